"""Block or allow URLs by stated rules, and the rest by rules mined from them.

Stated rules name a host, with all its subdomains, and a path prefix.  URLs
that one decides are labelled examples.  FP-growth finds token combinations
that are frequent among them, and those that nearly always go with one label
become rules of their own.  They are matched through an inverted index: each
token of a URL leads to the rules that need it, and a rule fires once all its
tokens have been seen.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.store import stored
from clickforge.llm.words import lower_ascii
from clickforge.sources.tables import read_table

#: (host, path prefix, verdict)
STATED = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
          ("org", "/fr/", "allow"))
MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.9
_LABEL = "verdict="


@dataclass(frozen=True)
class TokenRule:
    """URLs with all ``tokens`` get ``verdict``."""

    tokens: tuple[str, ...]
    verdict: str
    confidence: float
    support: float


def host(url: Column) -> Column:
    """Lower-case text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without one."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def stated_rule(rules: tuple[tuple[str, str, str], ...] = STATED) -> tuple[Column, Column]:
    """The longest rule that fits the columns ``host`` and ``path``, and its verdict; null if none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for site, prefix, word in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == site) | F.col("host").endswith("." + site)) & F.col("path").startswith(prefix)
        name, verdict = F.when(fits, site + prefix).otherwise(name), F.when(fits, word).otherwise(verdict)
    return name, verdict


def tokens() -> Column:
    """Distinct tokens of ``host`` and ``path``: host name, its ends, its first part, and path segments.

    Digits in a segment count as one sign, so numbered pages share a token.
    """
    ends = [F.concat(F.lit("host="), F.substring_index("host", ".", -n)) for n in (1, 2, 3)]
    first = F.concat(F.lit("sub="), F.substring_index("host", ".", 1))
    segments = F.transform(F.filter(F.split("path", "/"), lambda x: x != ""),
                           lambda x: F.concat(F.lit("path="), F.regexp_replace(x, r"\d+", "#")))
    return F.array_distinct(F.concat(F.array(*ends, first), segments))


def mine(examples: DataFrame, min_support: float = MIN_SUPPORT,
         min_confidence: float = MIN_CONFIDENCE) -> list[TokenRule]:
    """Rules from labelled URLs (tokens, verdict), best first.

    Every rule covers at least ``min_support`` of the examples, which bounds
    their number whatever the size of the input.  A rule is dropped if a part
    of its tokens already gives the verdict with the same confidence.
    """
    if examples.isEmpty():
        return []
    items = examples.select(F.concat("tokens", F.array(F.concat(F.lit(_LABEL), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    found = (model.associationRules.filter(F.col("consequent")[0].startswith(_LABEL))
             .select("antecedent", F.col("consequent")[0].alias("label"), "confidence", "support").collect())
    rules: list[TokenRule] = []
    for row in sorted(found, key=lambda r: (len(r.antecedent), sorted(r.antecedent))):
        mined = TokenRule(tuple(sorted(row.antecedent)), row.label.removeprefix(_LABEL), row.confidence, row.support)
        if not any(r.verdict == mined.verdict and r.confidence >= mined.confidence and set(r.tokens) < set(mined.tokens)
                   for r in rules):
            rules.append(mined)
    return sorted(rules, key=lambda r: (-r.confidence, -r.support, r.tokens))


def mined_verdict(url_tokens: Column, rules: list[TokenRule], default: str = "allow") -> Column:
    """Verdict of the best rule whose tokens a URL has; ``default`` if none fires."""
    index: dict[str, list[int]] = defaultdict(list)
    for number, rule in enumerate(rules):
        for token in rule.tokens:
            index[token].append(number)
    index = dict(index)

    @F.pandas_udf("string")
    def decide(column: pd.Series) -> pd.Series:
        def one(found: list[str]) -> str:
            missing: dict[int, int] = {}
            fired = len(rules)
            for token in found:
                for number in index.get(token, ()):
                    left = missing[number] = missing.get(number, len(rules[number].tokens)) - 1
                    if not left:
                        fired = min(fired, number)
            return rules[fired].verdict if fired < len(rules) else default

        return column.map(one)

    return decide(url_tokens)


def judge(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = STATED) -> DataFrame:
    """Add host, path, rule and verdict to rows with a ``url``, in place of columns of these names.

    A null URL, or one without ``://``, has an empty host and path and fits no
    stated rule.  An empty table gives an empty result.
    """
    urls = pages.drop("host", "path", "rule", "verdict", "tokens")
    urls = urls.withColumn("host", host(F.col("url"))).withColumn("path", path(F.col("url")))
    name, verdict = stated_rule(rules)
    urls = stored(urls.withColumn("rule", name).withColumn("verdict", verdict).withColumn("tokens", tokens()),
                  "url-tokens")
    found = mine(urls.filter("verdict is not null").select("tokens", "verdict"))
    return urls.withColumn("verdict", F.coalesce("verdict", mined_verdict(F.col("tokens"), found))).drop("tokens")


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge(read_table(spark, folder, "pages", ["page_id", "url"])).select(
        "page_id", "host", "path", "rule", "verdict", "url")
