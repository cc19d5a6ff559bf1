"""Parquet tables of the log platform, read by name from a table folder.

A table folder holds one Parquet dataset per table (``<folder>/<name>.parquet``,
a file or a directory).  Readers select only the columns a job needs so the
scan's ``ReadSchema`` stays narrow, and leave filters to Catalyst, which pushes
them into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table; ``columns`` prunes the scan to the listed columns."""
    df = spark.read.parquet(table_path(folder, name))
    if columns:
        df = df.select(*columns)
    return df


def read_stream_table(spark: SparkSession, folder: str, name: str,
                      schema: StructType | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of its files.

    New files dropped into a table directory become new micro-batches.  A table
    stored as a single file is addressed through a one-file glob, because the
    file source needs a directory as its base path.
    """
    path = table_path(folder, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)
