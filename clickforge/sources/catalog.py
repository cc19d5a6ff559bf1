"""Catalog tables: store a DataFrame under a database and read it back by name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database when missing; ``location`` places its tables."""
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{clause}")


def save_as_table(df: DataFrame, database: str, table: str, location: str | None = None,
                  mode: str = "overwrite") -> None:
    """Write ``df`` as ``database.table`` (creating the database if needed)."""
    ensure_database(df.sparkSession, database, location)
    df.write.mode(mode).saveAsTable(f"`{database}`.`{table}`")


def run_table(name: str) -> str:
    """A table name of its own for one run, so that a later run replaces no table still being read."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def read_by_name(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Make ``database`` current, then read ``table`` by its unqualified name."""
    spark.catalog.setCurrentDatabase(database)
    return spark.table(f"`{table}`")


def register_parquet(spark: SparkSession, database: str, table: str, path: str,
                     location: str | None = None) -> None:
    """Expose existing Parquet data as the catalog table ``database.table``.

    The table is external: registering it copies no data, and replacing it
    leaves the files where they are.
    """
    ensure_database(spark, database, location)
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    spark.sql(f"CREATE TABLE `{database}`.`{table}` USING parquet LOCATION '{path}'")
