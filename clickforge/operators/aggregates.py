"""Aggregates with explicit semantics for results that would otherwise
depend on physical layout: seeded folds over a stated number of slices, and
counts of repeated whole records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seeded_fold(df: DataFrame, value: str, seed: int, slices: int) -> DataFrame:
    """Sum where the seed is added once per slice and once more for the merge.

    The number of slices is an argument, not the physical partition count,
    so the result does not depend on how the rows happen to be partitioned.
    """
    total = F.coalesce(F.sum(value), F.lit(0)) + F.lit(seed * (slices + 1))
    return df.agg(total.cast("bigint").alias("total"))


def seeded_slice_sum(df: DataFrame, value: str, slice_col: str, seed: int,
                     slices: int) -> DataFrame:
    """Seeded sum per explicit slice (0..slices-1), then across slices.

    Each slice contributes ``seed + its sum``, an empty slice just the seed;
    the merge adds the seed once more.
    """
    spark = df.sparkSession
    per_slice = df.groupBy(slice_col).agg(F.sum(value).alias("_s"))
    all_slices = spark.range(slices).select(F.col("id").alias(slice_col))
    results = (all_slices.join(per_slice, slice_col, "left")
               .select((F.lit(seed) + F.coalesce(F.col("_s"), F.lit(0))).alias("_r")))
    return results.agg((F.lit(seed) + F.sum("_r")).cast("bigint").alias("total"))


def count_by_record(df: DataFrame, name: str = "count") -> DataFrame:
    """Rows per distinct whole record; nulls compare equal to nulls."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
