"""The whole corpus pipeline over a small folder of made-up documents."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from clickforge.llm import quality
from clickforge.llm.language_model import _narrowest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_drops_what_each_stage_finds(spark, tmp_folder):
    rng = random.Random(11)
    vocabulary = [a + b + c for a in "bdfgklm" for b in ("ar", "en", "ol", "ut") for c in ("", "a", "is", "on")]

    def prose(n: int) -> str:
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    item = prose(30)
    clean = {i: prose(60) for i in range(80)}
    toxic = {i: prose(30) + " vilenastyword " + prose(30) for i in range(100, 140)}
    copies = {200: clean[0], 201: clean[0] + " more", 202: clean[1]}
    odd = {300: None, 301: "", 302: " \n", 303: "one"}
    texts = clean | toxic | copies | odd | {400: prose(20) + " " + item + " " + prose(20)}
    rows = [(i, t, "en", rng.choice("ab"), 0) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_folder}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")

    kept = {}
    docs = spark.read.parquet(f"{tmp_folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tmp_folder).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id for r in docs.collect()}
    assert kept["toxicity"] == texts.keys() - toxic.keys()
    assert kept["near duplicates"] == kept["toxicity"] - copies.keys()
    assert kept["benchmark decontamination"] == kept["near duplicates"] - {400}

    found = corpus_pipeline.run(spark, tmp_folder).collect()
    assert {r.doc_id for r in found} <= kept["benchmark decontamination"] and len(found) > 40
    ends = [0]
    for row in sorted(found, key=lambda r: r.start):
        assert row.start == ends[-1]
        ends.append(row.start + row.n_tokens)


def test_pair_counts_beyond_32_bits_are_kept():
    large = np.array([1, 5_000_000_000])
    assert _narrowest(large).tolist() == large.tolist()
    assert _narrowest(large[:1]).dtype == np.uint32


def test_quality_replaces_columns_of_its_own_names(spark):
    docs = spark.createDataFrame([(1, "a few words", -5, "x")], "doc_id long, text string, n_words long, quality string")
    [row] = quality.judge(docs).collect()
    assert row.n_words == 3 and isinstance(row.quality, float)
