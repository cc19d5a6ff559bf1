"""Intermediate tables in the shared folder of the session.

A table written there cuts the lineage: later stages reread files that every
executor can reach, whatever happens to the executor that made them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.session import local_path, work_dir


#: Bytes of rows that a write passes to a Python worker at a time.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within this context, tasks pass rows to Python workers in batches of about ``BATCH_BYTES``.

    A batch is held several times over, by the executor and by the worker, so
    ten thousand long texts at a time would take hundreds of megabytes.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read again."""
    path = work_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mounted_folder(df: DataFrame, name: str) -> str:
    """A fresh shared folder as a path that Python workers can open and map."""
    path = local_path(work_dir(df.sparkSession, name))
    if "://" in path:
        raise ValueError(f"{path}: memory-mapped arrays need a mounted shared folder; "
                         "pass one that every worker can open")
    return path


def broadcast_if_small(table: DataFrame, rows: int = 500_000) -> DataFrame:
    """Mark a stored, narrow table for broadcast if it has at most ``rows`` rows.

    A larger one is left to the optimizer, which then joins by shuffle.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
