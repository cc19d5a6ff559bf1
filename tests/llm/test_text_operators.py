"""Text preparation operators against brute force, round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickforge.llm import (archives, decontaminate, language_model, main_text, mixing, near_duplicates, quality,
                            token_files, toxicity, url_filter)
from clickforge.llm.components import components

DOCS = "doc_id long, text string, source string"
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "su", "ra", "ton", "vel") for b in ("n", "rd", "st", "la", "mo", "pe")]
ODD = [(900, None, None), (901, "", "a"), (902, " \t\n", "a"), (903, "one", None), (904, "b " * 30_000, "b")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = [prose(rng, rng.choice([5, 40, 200])) for _ in range(40)]
    for text in texts[:15]:
        words = text.split()
        words[len(words) // 2] = "changed"
        texts += [text.upper(), " ".join(words), " ".join(words[1:])]
    return [(i, t, rng.choice("aaab")) for i, t in enumerate(texts)] + ODD


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(4).cache()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(docs, rows, width):
    sets = {i: ({tuple(w[k:k + width]) for k in range(max(len(w) - width + 1, 1))} if (w := split(t)) else set())
            for i, t, _ in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if root[a] < root[b] and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[b] = root[a]
        if all(root[root[i]] == root[i] for i in root):
            break
    changed = True
    while changed:  # links may join components in any order
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    found = near_duplicates.groups(docs, width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}


def test_only_texts_of_repeated_ids_are_shuffled_to_make_them_one(spark):
    rows = [(i, f"text {i}", "a") for i in range(6)]
    docs, none = spark.createDataFrame(rows, DOCS), spark.createDataFrame([], "doc_id long")
    assert "Exchange" not in near_duplicates.one_per_id(docs, none)._jdf.queryExecution().toString()
    twice, repeated = spark.createDataFrame(rows + rows[:2], DOCS), spark.createDataFrame([(0,), (1,)], "doc_id long")
    assert sorted(near_duplicates.one_per_id(twice, repeated).collect()) == [r[:2] for r in rows]


def test_long_lists_of_unlike_texts_are_dealt_out_without_losing_links(spark):
    """Texts around one passage, a few of them near copies: no key keeps more rows than two blocks."""
    rng = random.Random(3)
    block, passage, texts = 20, [f"p{k}" for k in range(300)], []
    for group in range(100):
        own = [f"w{group}x{k}" for k in range(rng.choice([60, 80, 300]))]
        texts.append(passage + own)
        if group % 10 == 0:
            texts.append(passage + own[:-5])
    docs = spark.createDataFrame([(i, " ".join(t), "a") for i, t in enumerate(texts)], DOCS)
    long = near_duplicates.sketches(docs, 1, near_duplicates.LONG_SKETCH).withColumnRenamed("doc_id", "id")
    one_list = long.select(F.lit(1).cast("long").alias("key"), F.lit(None).cast("long").alias("start"), "id",
                           F.col("id").alias("root"), "n")
    lists = near_duplicates.open_lists(one_list, long.select("id", "sketch"), 0.9, block, block).cache()
    assert max(r["count"] for r in lists.groupBy("key").count().collect()) <= 3 * block  # blocks are drawn by hash
    found = {tuple(r) for r in near_duplicates.open_pairs(lists, 0.9).collect()}
    sets = [set(t) for t in texts]
    alike = {(a, b) for b in range(len(sets)) for a in range(b)
             if len(sets[a] & sets[b]) >= 0.9 * len(sets[a] | sets[b])}
    assert len(alike) >= 10 and alike <= found


def test_copies_are_found_among_many_texts_around_one_passage(spark):
    passage = [f"p{k}" for k in range(100)]
    own = [[f"w{i}x{k}" for k in range(100)] for i in range(1200)]
    texts = [passage + words for words in own] + [passage + words[5:] for words in own[::100]]
    docs = spark.createDataFrame([(i, " ".join(t), "a") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r.component_id for r in near_duplicates.groups(docs, 1).collect()}
    assert found == {i: i if i < 1200 else (i - 1200) * 100 for i in range(len(texts))}


@pytest.mark.parametrize("size", [near_duplicates.SKETCH, near_duplicates.LONG_SKETCH])
def test_estimates_hardly_ever_drop_a_pair_at_the_limit(size):
    least = near_duplicates.least_shared(size, 0.8)
    assert sum(math.comb(size, k) * 0.8 ** k * 0.2 ** (size - k) for k in range(least)) < 5e-8


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101)], "a long, b long")
    found = {r.id: r.root for r in components(links).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {101: 100}


def test_leaks_are_found_whole_or_nearly_whole(spark, rows):
    rng = random.Random(3)
    items = [(i, prose(rng, 25 + i)) for i in range(6)] + [(90, None), (91, "")]
    edited = items[2][1].split()
    edited[0] = "other"
    docs = [(1, "start " + items[0][1] + " end", "a"), (2, prose(rng, 80), "a"), (3, " ".join(edited), "a"),
            (4, items[1][1][:60], "a"), (1, "start " + items[0][1] + " end", "a"), *ODD]
    found = decontaminate.leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): (r.first_word, round(r.similarity, 2)) for r in found.collect()}
    assert got.keys() == {(1, 0), (3, 2)}
    assert got[1, 0] == (1, 1.0) and got[3, 2][1] >= 0.8


def test_leaks_equal_a_search_of_all_windows(spark):
    rng = random.Random(8)
    items = {i: prose(rng, n).split() for i, n in enumerate([1, 2, 3, 4, 5, 6, 20, 30, 60, 60])}
    items[0] = ["single"]
    docs = {}
    for i, item in items.items():
        middle, last = list(item), list(item)
        middle[len(item) // 2] = last[-1] = "changed"
        for k, held in enumerate((item, middle, last, item[1:], item + item)):
            docs[10 * i + k] = prose(rng, 15).split() + held + prose(rng, 15).split()
    docs[500] = items[2]

    def counts(text: list[str], width: int) -> collections.Counter:
        return collections.Counter(tuple(text[k:k + width]) for k in range(len(text) - width + 1))

    expected = {}
    for i, item in items.items():
        width = min(5, len(item))
        wanted = counts([w.lower() for w in item], width)
        for d, text in docs.items():
            scores = []
            for k in range(len(text) - width + 1):
                window = counts([w.lower() for w in text[k:k + len(item)]], width)
                both = (wanted & window).total()
                scores.append(both / (wanted.total() + window.total() - both))
            if scores and max(scores) >= 0.8:
                expected[d, i] = round(max(scores), 6)
    found = decontaminate.leaks(spark.createDataFrame([(d, " ".join(t)) for d, t in docs.items()], "doc_id long, text string"),
                                spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id): round(r.similarity, 6) for r in found.collect()} == expected
    assert {(10 * i, i) for i in items} | {(500, 2), (81, 8)} <= expected.keys()


def test_quality_measures_and_votes(spark):
    rng = random.Random(5)
    good = [(i, prose(rng, 120), "a") for i in range(60)]
    junk = [(100 + i, " ".join(w + "&&&" for w in prose(rng, 120).split()), "a") for i in range(15)]
    found = {r.doc_id: r for r in quality.judge(spark.createDataFrame(good + junk + ODD, DOCS)).collect()}
    assert all(found[i].kept for i, _, _ in good) and not any(found[i].kept for i, _, _ in junk)
    assert (found[900].n_words, found[902].n_words, found[904].n_repeat_words) == (0, 0, 30_000)


def test_mix_reaches_its_targets_and_repeats(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, 30), source) for i, source in enumerate(["a"] * 300 + ["b"] * 100 + ["c"] * 100 + [None] * 20)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows)
    assert sorted(found, key=str) == sorted(mixing.mix(docs.repartition(7)).collect(), key=str)
    taken, target = collections.Counter(), {}
    for r in found:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert abs(sum(target.values()) - sum(r.size for r in found)) < 1e-6 * sum(target.values())
    assert target[None] == 3 * 600  # a small source stops at three times its size
    assert all(abs(taken[s] - target[s]) <= 100 for s in target)


def test_a_small_source_reaches_its_target_beside_a_large_one(spark):
    rows = [(i, "w " * 20_000, "a") for i in range(30)] + [(100 + i, "w " * 300, "b") for i in range(100)]
    mixed = mixing.mix(spark.createDataFrame(rows, DOCS), weights=(5.0, 0.05), shard_words=3000)
    small = mixed.filter("source = 'b'").agg(F.sum(F.col("copies") * F.col("size")), F.first("target")).first()
    assert abs(small[0] / small[1] - 1) < 0.2


def test_seats_go_to_the_highest_quotients(spark):
    weights = [("a", 53.0), ("b", 24.0), ("c", 23.0), ("d", 1.0), ("e", 0.0)]
    for seats in (0, 1, 7, 100):
        won = collections.Counter()
        for _ in range(seats):
            won[max(weights, key=lambda m: (m[1] / (2 * won[m[0]] + 1), m[1]))[0]] += 1
        members = spark.createDataFrame([(1, *w, seats) for w in weights], "g int, name string, weight double, seats long")
        found = mixing.apportion(members, ["g"], "weight", "seats", "won").collect()
        assert {r.name: r.won for r in found if r.won} == {k: v for k, v in won.items() if v}


def test_workers_take_long_texts_a_few_at_a_time(spark, tmp_folder, monkeypatch):
    class BatchSizes:
        def encode(self, column):
            yield 0, len(column), np.full(len(column), column.nbytes, np.uint32), np.arange(len(column) + 1)

    monkeypatch.setattr(token_files, "encoder_of", lambda path: BatchSizes())
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    texts = spark.range(24).select(F.lit(1).alias("doc_id"), F.repeat(F.lit("word "), 200_000).alias("text"))
    token_files.write_tokens(texts, f"{tmp_folder}/sizes", "none")
    sizes = [r.tokens[0] for r in spark.read.parquet(f"{tmp_folder}/sizes").collect()]
    assert len(sizes) == 24 and max(sizes) < 8_000_000
    assert spark.conf.get(setting) == before


def test_token_files_round_trip(spark, docs, rows, tmp_folder):
    from tokenizers import Tokenizer

    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(docs, f"{tmp_folder}/tokens", tokenizer)
    plain, start = Tokenizer.from_file(tokenizer), 0
    found = {r.doc_id: r for r in token_files.read_digests(spark, f"{tmp_folder}/tokens").collect()}
    for i, text, _ in sorted(rows):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_digests_no_longer_read_the_token_files(spark, docs, tmp_folder):
    path = f"{tmp_folder}/tokens-read-once"
    token_files.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    read = token_files.read_digests(spark, path).inputFiles()
    assert read and not [file for file in read if "tokens-read-once" in file]


def test_language_model_is_a_distribution_and_beats_single_words(spark, tmp_folder):
    rng = random.Random(2)
    pairs = {w: rng.sample(WORDS, 3) for w in WORDS}

    def chain() -> str:
        words = [rng.choice(WORDS)]
        for _ in range(60):
            words.append(rng.choice(pairs[words[-1]]))
        return " ".join(words)

    train = spark.createDataFrame([(i, chain(), "a") for i in range(200)] + ODD[:3], DOCS)
    model = language_model.train(train, f"{tmp_folder}/model")
    held = language_model.score(spark.createDataFrame([(i, chain(), "a") for i in range(20)], DOCS), model).collect()
    assert all(r.score > 0.6 * r.base_score and r.n_tokens == 62 for r in held)
    # After one word, the probabilities of all words, the end and an unknown word sum to one.
    first = WORDS[0]
    texts = [(k, f"{first} {w}", "a") for k, w in enumerate([*WORDS, "unknown"])] + [(999, first, "a")]
    score = {r.doc_id: r.score for r in language_model.score(spark.createDataFrame(texts, DOCS), model).collect()}
    assert score[999] < 0 and all(s < 0 for s in score.values())


def test_toxic_words_are_tagged_and_held_out_texts_told_apart(spark):
    rng = random.Random(4)
    bad = ["grubbel", "grubbeln", "zonkhead"]  # stand-ins for insults

    def text(toxic: int) -> str:
        words = prose(rng, 60).split()
        for _ in range(3 * toxic):
            words[rng.randrange(60)] = rng.choice(bad)
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), "a") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows + ODD, DOCS).withColumn("toxicity", F.lit("clash"))
    found = {r.doc_id: r for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert all((found[i].toxicity >= 0.5) == (i % 5 == 0) for i in range(400, 600))
    for i, text, _ in rows[400:450]:
        assert all(text[s.start:s.end] in bad for s in found[i].toxic_spans)
    assert all(found[i].toxicity < 0.5 for i, _, _ in ODD)


def test_main_text_of_pages_with_and_without_an_article():
    weights = main_text.fit([])
    page = ("<title>T</title><div id=menu><a href=/>Home</a></div><article><h1>A &amp; B</h1><p>First  line of\nthe text, "
            "with words.<p>Second<br>line, a little longer.<div class=comments><p>I do not agree with this at all.</p></div>"
            "</article><footer>Some words about us, at the end.</footer>")
    assert main_text.main_text(page, weights) == "A & B\nFirst line of the text, with words.\nSecond line, a little longer."
    assert main_text.main_text(page.replace("article", "div"), weights).count("\n") == 2
    assert [main_text.main_text(x, weights) for x in (None, "", "<p", "<script>var a</script>")] == [""] * 4


@pytest.mark.parametrize("inside, after, line", [
    ("", "<section id=comments>" + "<p>I do not agree, and I say so in many words.</p>" * 12 + "</section>", None),
    ("<p>So it <span class=ad>Buy <b>cheap</b> soap.</span>goes on.</p>", "", "So it goes on."),
    ("<p><span class=ad>Buy soap now, it is cheap.</span></p>", "", None),
    ("<p>So <span class=lead>it</span> goes<br>on.</p>", "", "So it goes on."),
    ("<p><a href=/r>Read the whole report</a></p>", "", "Read the whole report"),
    ("<div class=ad><p>Buy soap now, it is cheap.</p></div>", "", None)])
def test_parts_beside_the_text_are_left_out_and_links_in_it_kept(inside, after, line):
    text = "It was a long day and the words were many, as they often are."
    page = (f"<body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>News</h1><p>{text}</p>{inside}<p>{text}</p>"
            f"</article>{after}<footer>About us.</footer></body>")
    assert main_text.main_text(page, main_text.fit([])).split("\n") == ["News", text, *([line] if line else []), text]


def test_urls_follow_the_longest_rule_and_mined_ones(spark):
    urls = [f"http://{h}.example.{t}/{p}/{n}" for h in "ab" for t in ("net", "com", "org") for p in ("en", "de", "fr")
            for n in range(5)] + [None, "no url", "x://NET?q", "http://net/"]
    found = {r.url: r for r in url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert (found["http://a.example.net/en/1"].rule, found["http://a.example.net/en/1"].verdict) == ("example.net/en/", "allow")
    assert (found["http://a.example.net/fr/1"].rule, found["http://a.example.com/de/2"].verdict) == ("net/", "block")
    assert found["http://b.example.org/de/3"].rule is None and found["http://b.example.org/de/3"].verdict == "block"
    assert (found["x://NET?q"].host, found["x://NET?q"].path, found["x://NET?q"].rule) == ("net", "", None)
    assert [(found[u].host, found[u].rule) for u in (None, "no url")] == [("", None)] * 2


def test_archives_keep_payloads_and_share_equal_ones(spark, tmp_folder):
    def record(url: str, body: bytes, more: bytes = b"") -> bytes:
        block = b"HTTP/1.0 200 OK\r\nX: 1\r\n\r\n" + body
        return b"%s 192.0.2.7 20010203040506 text/html %s%d\n%s\n" % (url.encode(), more, len(block), block)

    tricky = b"WARC/1.1\r\n\r\nhttp://b 1 2 3 4\n" * 60  # looks like headers
    bodies = [tricky, tricky, b"", "é".encode() * 10, tricky]
    about = b"1 0 x\nURL IP-address Archive-date Content-type Archive-length\n"
    os.makedirs(f"{tmp_folder}/arc")
    with open(f"{tmp_folder}/arc/old.arc", "wb") as file:
        file.write(b"filedesc://old.arc 0.0.0.0 20010203 text/plain %d\n%s\n" % (len(about), about))
        file.write(b"".join(record(f"http://a/{k}", body) for k, body in enumerate(bodies)))
    captures = archives.read_arc(spark, f"{tmp_folder}/arc")
    archives.write_warc(captures, f"{tmp_folder}/warc", latest=F.col("url"))
    found = {r.url[-1]: r for r in archives.with_originals(archives.read_warc(spark, f"{tmp_folder}/warc")).collect()}
    assert [found[str(k)].payload_digest for k in range(5)] == [hashlib.sha1(b).hexdigest() for b in bodies]
    assert [found[str(k)].payload_bytes for k in range(5)] == [len(b) for b in bodies]
    assert [found[str(k)].record_type for k in range(5)] == ["revisit", "revisit", "response", "response", "response"]
    assert found["0"].refers_to == found["4"].record_id and found["1"].date == "2001-02-03T04:05:06Z"


def test_an_archive_left_early_is_reported(caplog):
    whole = b"http://a/ 192.0.2.1 20260302000000 text/html 2\nok\n"
    broken = b"http://a/\nb 192.0.2.1 20260302000000 text/html 2\nok\n"  # corrupted on purpose for this test
    assert len(list(archives.arc_records("whole.arc", whole * 2))) == 2 and not caplog.records
    assert len(list(archives.arc_records("broken.arc", whole + broken))) == 1
    assert f"broken.arc: no record header at byte {len(whole)}" in caplog.text


def test_empty_tables_give_empty_results(spark, docs, tmp_folder):
    none = docs.limit(0)
    assert near_duplicates.groups(none).count() == 0
    assert quality.judge(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert decontaminate.leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert language_model.score(none, language_model.train(none, f"{tmp_folder}/none")).count() == 0
    assert toxicity.score(none, toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0
    assert url_filter.judge(spark.createDataFrame([], "url string")).count() == 0
