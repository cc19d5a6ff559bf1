"""Text quality by weak supervision.

Rules that each see one property of a text vote good, bad or abstain.  No rule
decides alone: expectation-maximisation estimates from all votes together how
often each rule is right, and a text is kept if its posterior probability of
being good reaches one half.

The expectations depend on a text only through its votes, so texts are counted
per pattern of votes first; the fit then works on at most 3 ** len(RULES)
counts, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.compute import with_computed
from clickforge.llm.store import stored
from clickforge.llm.words import words
from clickforge.sources.tables import read_table

WINDOW = 8
GOOD, BAD, ABSTAIN = 1, -1, 0


def _ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.col(part) / F.nullif(whole, F.lit(0)), F.lit(0.0))


def _vote(value: Column, bad: Callable[[Column], Column], good: Callable[[Column], Column]) -> Column:
    return F.when(bad(value), BAD).when(good(value), GOOD).otherwise(ABSTAIN)


#: Each rule maps the measures of a text to its vote.
RULES: dict[str, Callable[[], Column]] = {
    "word_length": lambda: _vote(_ratio("word_chars", "n_words"), lambda r: (r < 2.5) | (r > 11),
                                 lambda r: (r >= 3) & (r <= 8)),
    "symbols": lambda: _vote(_ratio("n_symbols", "n_words"), lambda r: r > 0.1, lambda r: r < 0.02),
    "letters": lambda: _vote(_ratio("n_letters", "word_chars"), lambda r: r < 0.9, lambda r: r > 0.93),
    "symbol_lines": lambda: _vote(_ratio("n_symbol_lines", "n_lines"), lambda r: r > 0.3, lambda r: r < 0.1),
    "repeated_words": lambda: _vote(_ratio("n_repeat_words", "n_words"), lambda r: r > 0.3, lambda r: r < 0.1),
    "repeated_lines": lambda: _vote(_ratio("n_dup_lines", "n_lines"), lambda r: r > 0.3, lambda r: r < 0.1),
    "vocabulary": lambda: _vote(_ratio("n_distinct_words", "n_words") * F.sqrt("n_words"), lambda r: r < 1.5,
                                lambda r: r > 4),
}


def measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules read, over the whole ``text``; null counts as empty.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``),
    n_letters (digits too), n_lines (with a word), n_symbol_lines (with three symbols or
    more), n_dup_lines (equal to an earlier one),
    n_distinct_words, and n_repeat_words: words inside some window of eight
    words that occurs at least twice in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    out = with_computed(docs, _words=words(F.col("text")),
                        _lines=F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]")))
    out = with_computed(out, _joined=F.array_join("_words", ""),
                        _hashes=F.transform("_words", lambda x: F.xxhash64(x)))

    def window(x: Column, i: Column) -> Column:
        return F.xxhash64(x, *(F.get("_hashes", i + k) for k in range(1, WINDOW)))

    starts = F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))
    out = with_computed(out, _windows=F.slice(F.transform("_hashes", window), 1, starts))
    # Equal windows are neighbours once sorted; most texts have none and skip the sort.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = with_computed(out, _placed=F.when(repeats, placed))
    twice = F.filter("_placed", lambda x, k: (x["h"] == F.get("_placed", k - 1)["h"])
                     | (x["h"] == F.get("_placed", k + 1)["h"]))
    out = with_computed(out, _found=F.array_sort(F.transform(twice, lambda x: x["i"])))
    covered = F.transform("_found", lambda p, k: F.least(
        F.lit(WINDOW), F.coalesce(F.get("_found", k + 1) - p, F.lit(WINDOW))))
    symbols = F.length("_joined") - F.length(F.regexp_replace("_joined", r"[#*$%&|<>]", ""))
    counts = {
        "n_words": F.size("_words"), "word_chars": F.length("_joined"), "n_symbols": symbols,
        "n_letters": F.length(F.regexp_replace("_joined", r"[^\p{L}\p{N}]+", "")),
        "n_symbol_lines": F.size(F.filter("_lines", lambda x: x.rlike(r"([#*$%&|<>][^#*$%&|<>]*){3}"))),
        "n_lines": F.size("_lines"), "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_distinct_words": F.size(F.array_distinct("_hashes")),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)),
    }
    return out.select(*[c for c in docs.columns if c != "text" and c not in counts],
                      *(x.cast("long").alias(name) for name, x in counts.items()))


def fit(patterns: list[tuple[tuple[int, ...], int]], steps: int = 200) -> tuple[float, list[dict[int, float]]]:
    """Prior log-odds of a good text, and for each rule the log-odds that each vote adds.

    ``patterns`` are vote tuples with their number of texts.  A rule is
    described by how it votes on good and on bad texts; both start from the
    guess that two bad votes make a bad text, and are refined in turn with the
    posteriors.
    """
    total = sum(n for _, n in patterns)
    if not total:
        return 0.0, []
    posterior = [1 / (1 + math.exp(4 * votes.count(BAD) - 6)) for votes, _ in patterns]
    for _ in range(steps):
        good = sum(p * n for p, (_, n) in zip(posterior, patterns))
        prior = math.log((good + 1) / (total - good + 1))
        rules = []
        for j in range(len(patterns[0][0])):
            sums = {v: [1.0, 1.0] for v in (GOOD, BAD, ABSTAIN)}
            for p, (votes, n) in zip(posterior, patterns):
                sums[votes[j]][0] += p * n
                sums[votes[j]][1] += (1 - p) * n
            rules.append({v: math.log(a / (good + 3)) - math.log(b / (total - good + 3))
                          for v, (a, b) in sums.items()})
        last, posterior = posterior, [
            1 / (1 + math.exp(-max(-50.0, min(50.0, prior + sum(r[v] for r, v in zip(rules, votes))))))
            for votes, _ in patterns]
        if max(abs(a - b) for a, b in zip(last, posterior)) < 1e-9:
            break
    return prior, rules


def judge(docs: DataFrame) -> DataFrame:
    """Add the measures of each text, ``quality`` (posterior probability) and ``kept``.

    An empty table gives an empty result; an empty text has all measures 0 and
    is judged by the votes on those.  ``text`` is not returned.  Columns with
    the name of an added one are replaced; all others stay.
    """
    votes = [f"_vote_{name}" for name in RULES]
    measured = stored(measures(docs).select("*", *(rule().alias(v) for v, rule in zip(votes, RULES.values()))),
                      "quality-measures")
    patterns = [(tuple(row[:-1]), row[-1]) for row in measured.groupBy(*votes).count().collect()]
    prior, rules = fit(patterns)
    odds = F.lit(prior)
    for name, added in zip(votes, rules):
        odds = odds + F.when(F.col(name) == GOOD, added[GOOD]).when(F.col(name) == BAD, added[BAD]) \
            .otherwise(added[ABSTAIN])
    quality = 1 / (1 + F.exp(-odds))
    return measured.withColumn("quality", quality).withColumn("kept", F.col("quality") >= 0.5).drop(*votes)


def run_quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document.

    Texts of under 20 words, and those with over 30 of 100 words in repeated
    windows, fail whatever the posterior says.
    """
    judged = judge(read_table(spark, folder, "documents", ["doc_id", "text"]))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "quality")
