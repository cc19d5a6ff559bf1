"""Expressions for the mobile traffic log and phone number prefixes.

A traffic line is tab-separated with a varying number of fields (the host field
is optional), so fields are taken by position: the phone is the second field,
upload and download bytes the third and second from the end.  Trailing empty
fields are dropped before counting from the end, as a line may end in tabs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.functions.compute import with_computed
from clickforge.functions.text import is_digits, split_tokens

# Phone number prefixes routed to their own output bucket; any other prefix,
# or a number shorter than three characters, goes to the last bucket.
PREFIX_BUCKETS = {"136": 0, "137": 1, "138": 2, "139": 3}
OTHER_BUCKET = 4


def with_flow_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_good``, ``phone``, ``up_flow``, ``down_flow`` and ``sum_flow``."""
    up = F.expr("try_cast(_up_raw as bigint)")
    down = F.expr("try_cast(_down_raw as bigint)")
    good = (F.col(line_col).isNotNull() & (F.size("_fields") >= 5)
            & is_digits(F.col("_up_raw")) & is_digits(F.col("_down_raw")))
    return (with_computed(df, _fields=split_tokens(F.col(line_col), "\t"))
            .withColumn("_up_raw", F.when(F.size("_fields") >= 5, F.element_at("_fields", -3)))
            .withColumn("_down_raw", F.when(F.size("_fields") >= 5, F.element_at("_fields", -2)))
            .withColumn("_good", F.coalesce(good, F.lit(False)) & up.isNotNull() & down.isNotNull())
            .withColumn("phone", F.when(F.col("_good"), F.col("_fields")[1]))
            .withColumn("up_flow", F.when(F.col("_good"), up))
            .withColumn("down_flow", F.when(F.col("_good"), down))
            .withColumn("sum_flow", F.col("up_flow") + F.col("down_flow"))
            .drop("_fields", "_up_raw", "_down_raw"))


def prefix_bucket(phone: Column) -> Column:
    """Output bucket of a phone number from its first three characters."""
    prefix = F.substring(phone, 1, 3)
    expr = F.lit(OTHER_BUCKET)
    for code, bucket in sorted(PREFIX_BUCKETS.items(), key=lambda kv: kv[1], reverse=True):
        expr = F.when((F.length(phone) >= 3) & (prefix == code), F.lit(bucket)).otherwise(expr)
    return expr.cast("int")
