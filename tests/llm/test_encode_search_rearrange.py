"""Byte-pair encoding, ranked search and fill-in-the-middle against libraries, brute force and SQL.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickforge.llm import bpe, fill_in_middle, ranked_search, token_files
from clickforge.llm.pieces import PieceEncoder

DOCS = "doc_id long, text string, note string"
PARTS = ["a", "aa", "b", " ", "  ", "\n", "'s", "'", "re", "...", "==", "the", "<|endoftext|>", " ", "é", "\U0001f600",
         "1", "00", "ing", "\t", ",", ".", "(", "\x1c", "　", "$1", "\\E", "<P>"]


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    mixed = ["".join(rng.choice(PARTS[:rng.randint(2, len(PARTS))]) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    return [*mixed, *mixed[:20], None, "", " ", "ab" * 400_000, "word and " * 30_000]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A table folder of odd documents and queries."""
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, t, "x") for i, t in enumerate(odd_texts())]
    spark.createDataFrame(rows, DOCS).repartition(5).write.parquet(f"{path}/documents.parquet")
    items = [(0, "The re 00 ing"), (1, None), (2, ""), (3, "zzz"), (4, "a a a b"), (4, "a a a b"), (None, "é the")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_bpe_round_trip_equals_library(spark, folder, tokenizer, library):
    found = {r.doc_id: r for r in bpe.run_bpe_round_trip(spark, folder, tokenizer).collect()}
    texts = odd_texts()
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert found[i].n_tokens == len(ids), text
        assert found[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_decode_replaces_broken_characters(spark, tokenizer, library):
    whole = library.encode("\U0001f600", add_special_tokens=False).ids
    rows = spark.createDataFrame([(1, whole[:-1], "x"), (2, None, "y"), (3, [], "z")],
                                 "id int, token_ids array<int>, decoded string")
    found = {r.id: r.decoded for r in bpe.decode(rows, tokenizer).collect()}
    assert found == {1: library.decode(whole[:-1], skip_special_tokens=False), 2: "", 3: ""}


def test_encoders_start_afresh_when_full(tokenizer, library, monkeypatch):
    monkeypatch.setattr("clickforge.llm.pieces.KEPT_BYTES", 500)
    monkeypatch.setattr("clickforge.llm.bpe.KEPT_PAIRS", 3)
    texts = [t or "" for t in odd_texts()[:100]]
    for pieces in (bpe.BytePairs(tokenizer).encode_pieces, token_files.LibraryPieces(tokenizer)):
        encoder = PieceEncoder(pieces)
        for text in texts:
            [(_, _, ids, _)] = encoder.encode(pa.array([text]))
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_encode_keeps_other_columns_and_empty_tables(spark, tokenizer):
    docs = spark.createDataFrame([("k", "the a", 5), ("k", "the a", 5)], "doc_id string, text string, token_ids int")
    assert [tuple(r) for r in bpe.encode(docs, tokenizer).collect()] == [("k", "the a", [1169, 257])] * 2
    assert bpe.decode(bpe.encode(docs.limit(0), tokenizer), tokenizer).collect() == []


def brute_force_ranks(docs: list, items: list, size: int = 10) -> list[tuple]:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(i, collections.Counter(terms(t))) for i, t in docs]
    filled, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            length = 25 + 75 * sum(c.values()) * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * length)) for t in terms(text) if c[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scored)[:size])]
    return sorted(out, key=str)


def test_ranked_search_equals_brute_force(spark, folder):
    items = [(0, "The re 00 ing"), (1, None), (2, ""), (3, "zzz"), (4, "a a a b"), (4, "a a a b"), (None, "é the")]
    expected = brute_force_ranks(list(enumerate(odd_texts())), items)
    found = ranked_search.run_ranked_search(spark, folder).collect()
    assert sorted(map(tuple, found), key=str) == expected
    docs, queries = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    in_blocks = ranked_search.search(docs, queries, block_chars=150).collect()
    assert sorted(map(tuple, in_blocks), key=str) == expected


def test_ranked_search_ties_nulls_and_empty_tables(spark):
    rows = [(9, "same words"), (3, "same words"), (3, "same words"), (None, "same words"), (5, None), (6, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit(1))
    items = spark.createDataFrame([("q", "WORDS", 1)], "item_id string, text string, rank int")
    found = ranked_search.search(docs, items, size=2).collect()
    assert [tuple(r) for r in found] == brute_force_ranks(rows, [("q", "WORDS")], 2)
    assert [r.doc_id for r in found] == [3, 3]
    assert ranked_search.search(docs.limit(0), items).collect() == []
    assert ranked_search.search(docs, items.limit(0)).collect() == []


def test_fill_in_middle_equals_sql(spark, folder):
    found = fill_in_middle.run_fill_in_middle(spark, folder)
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet/*.parquet')")
    expected = db.execute(fill_in_middle.FILL_IN_MIDDLE_SQL).fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert {r.form for r in found.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    assert found.filter("output_sha256 = restored_sha256 and form != 'plain'").isEmpty()


def test_fill_in_middle_odd_rows(spark):
    rows = [(None, "some text", 7), (1, None, 7), (2, "x", 7), (2, "x", 7), (3, "with <S> inside", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim_text int")
    found = fill_in_middle.rearrange(docs, plain_percent=0)
    restored = found.select("text", "fim_form", fill_in_middle.restore(F.col("fim_text"), F.col("fim_form")).alias("r"))
    assert all(r.r == (r.text or "") for r in restored.collect())
    assert restored.filter("fim_form = 'plain'").count() == 2
    assert fill_in_middle.rearrange(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        fill_in_middle.rearrange(docs, markers=("aba", "b", "c"))


def test_texts_are_encoded_in_small_parts():
    def lengths(pieces):
        found = np.array([len(p) for p in pieces])
        return np.ones(found.sum(), np.uint32), found

    texts = [f"word{k} " * 5000 for k in range(40)]
    parts = [(first, last, len(ids)) for first, last, ids, _ in PieceEncoder(lengths).encode(pa.array(texts))]
    assert [row for first, last, _ in parts for row in range(first, last)] == list(range(40))
    assert sum(n for *_, n in parts) == sum(map(len, texts))
    assert max(n for *_, n in parts) <= 300_000
