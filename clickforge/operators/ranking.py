"""Ranking within groups and ordered limits.

``rank`` gives tied rows the same rank and leaves gaps after them.  Filtering
on ``rank <= n`` with a literal bound lets Spark plan a ``WindowGroupLimit``
that drops rows before the window sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition_by: list[str], order_by: list[Column],
                name: str = "rank") -> DataFrame:
    """Add the rank of each row within its partition (ties share, gaps follow)."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.rank().over(window))


def top_n_per_group(df: DataFrame, partition_by: list[str], order_by: list[Column],
                    n: int = 3, name: str = "rank") -> DataFrame:
    """Rows ranked ``n`` or better; ties can give more than ``n`` rows."""
    return rank_within(df, partition_by, order_by, name).where(F.col(name) <= F.lit(n))


def beyond_top_n(df: DataFrame, partition_by: list[str], order_by: list[Column],
                 n: int = 3, name: str = "rank") -> DataFrame:
    """Rows ranked worse than ``n``, worst rank first."""
    return (rank_within(df, partition_by, order_by, name)
            .where(F.col(name) > F.lit(n))
            .orderBy(F.col(name).desc()))


def first_n(df: DataFrame, order_by: list[Column], n: int, pos: str = "pos") -> DataFrame:
    """The first ``n`` rows in the given order, with their 1-based position.

    Plans as a ``TakeOrderedAndProject``: each task keeps its own best ``n``
    rows, so only ``n`` rows per task reach the final merge.
    """
    top = df.orderBy(*order_by).limit(n)
    window = Window.orderBy(*order_by)
    return top.withColumn(pos, F.row_number().over(window).cast("int"))
