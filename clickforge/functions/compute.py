"""Evaluate costly per-row expressions once.

Catalyst pushes a filter below the projection that defines the columns it
tests, substituting their definitions; a parser whose validity test refers to
a split line several times would then split the line several times per row.
Columns produced by a generator cannot be substituted that way, so
``with_computed`` emits the expressions through a one-element ``inline``: each
is evaluated once per row and later filters test the stored value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with the named columns added, each evaluated exactly once per row."""
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
