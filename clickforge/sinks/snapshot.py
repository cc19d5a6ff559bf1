"""Typed snapshots and JSON Lines output."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Timestamps in JSON output keep their microseconds and a UTC offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def save_snapshot(df: DataFrame, path: str) -> None:
    """Save rows with their column types (Parquet keeps the schema)."""
    df.write.mode("overwrite").parquet(path)


def store_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write the rows once to ``path`` (Parquet) and return them read back.

    A job that both writes an output and returns its rows computes them once
    this way: the output writer and the caller read the stored rows instead
    of running the plan again, and the lineage ends at the stored copy.
    ``path`` belongs in the shared work folder so a lost executor loses none
    of it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as JSON Lines; null fields are left out of their objects."""
    df.write.mode(mode).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def append_json_lines(df: DataFrame, path: str) -> None:
    """Add rows as JSON Lines to ``path``; files already there are left untouched."""
    write_json_lines(df, path, mode="append")
