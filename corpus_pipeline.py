"""Prepare a document corpus for training, from raw documents to token files.

    from corpus_pipeline import run
    run(spark, "/data/corpus")

The folder holds the tables ``documents``, ``labels`` and ``benchmark``.  Each
stage takes all documents that the one before it kept, and its result is
written to the shared folder of the session before the next begins, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm import decontaminate, mixing, near_duplicates, token_files, toxicity
from clickforge.llm.store import broadcast_if_small, stored
from clickforge.session import work_dir
from clickforge.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` whose doc_id is not in ``dropped``; rows with a null id stay."""
    return docs.join(broadcast_if_small(stored(dropped.select("doc_id").distinct(), name)), "doc_id", "left_anti") \
        .select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the toxicity model, trained on the labels, does not reject."""
    model = toxicity.train(docs, read_table(spark, folder, "labels", ["doc_id", "toxic"]))
    return toxicity.score(docs, model).filter(F.col("toxicity") < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    found = near_duplicates.groups(docs)
    return _without(docs, found.filter("doc_id != component_id"), "near-duplicates")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return _without(docs, decontaminate.leaks(docs, read_table(spark, folder, "benchmark", ["item_id", "text"])),
                    "leaking-documents")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    copies = mixing.mix(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0")
    copies = broadcast_if_small(stored(copies.withColumnRenamed("doc_id", "taken_id"), "mix-copies"))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["taken_id"]))
            .select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .drop("copy"))


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token ids of the mix and list its documents from the files."""
    path = work_dir(spark, "corpus-tokens")
    token_files.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_digests(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
