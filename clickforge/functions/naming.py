"""The ``Name:`` label function, as a Column expression and as a SQL function."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Text put in front of every username.
NAME_PREFIX = "Name:"


def prefix_name(username: Column) -> Column:
    """``Name:`` followed directly by the value; null stays null."""
    return F.concat(F.lit(NAME_PREFIX), username)


def register_prefix_function(spark: SparkSession, name: str = "prefix_name") -> None:
    """Register the label as a temporary SQL function of the session.

    It is a SQL function body, so Catalyst inlines it and no Python runs.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
              f"RETURN concat('{NAME_PREFIX}', s)")
