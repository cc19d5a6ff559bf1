"""Expressions for ad-click records.

A click travels as the text ``<epoch_ms> <area> <city> <userid> <adid>``, one
space between fields.  A record is valid when splitting on every single space
gives at least five fields, the first one or more ASCII digits and the next
four non-empty; fields after the fifth are ignored.  A doubled space therefore
makes an empty field and an invalid record.

Day and minute labels are computed from the epoch value with integer
arithmetic, so they are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.functions.compute import with_computed
from clickforge.functions.text import is_digits

MS_PER_DAY = 86_400_000
MS_PER_MINUTE = 60_000
# The latest time a timestamp can hold; a longer run of digits is a bad time.
MAX_MS = 9_223_372_036_854_775

# Columns every parsed click carries, in output order.
CLICK_FIELDS = ["ts", "area", "city", "userid", "adid"]


def time_ms(text: Column) -> Column:
    """Digits as epoch milliseconds; null when no timestamp can hold them."""
    value = text.try_cast("bigint")
    return F.when(value <= F.lit(MAX_MS), value)


def with_click_fields(df: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add ``_valid``, ``ts_ms``, ``ts``, ``area``, ``city``, ``userid``, ``adid``."""
    df = with_computed(df, _parts=F.split(F.col(value_col), " ", -1))
    parts = F.col("_parts")
    n = F.size(parts)

    def field(i: int) -> Column:
        return F.when(n > i, parts[i])

    valid = (F.col(value_col).isNotNull() & (n >= 5) & is_digits(field(0))
             & (F.length(field(1)) > 0) & (F.length(field(2)) > 0)
             & (F.length(field(3)) > 0) & (F.length(field(4)) > 0))
    ts_ms = time_ms(field(0))
    return (df
            .withColumn("_valid", F.coalesce(valid, F.lit(False)) & ts_ms.isNotNull())
            .withColumn("ts_ms", F.when(F.col("_valid"), ts_ms))
            .withColumn("ts", F.timestamp_millis(F.col("ts_ms")))
            .withColumn("area", F.when(F.col("_valid"), field(1)))
            .withColumn("city", F.when(F.col("_valid"), field(2)))
            .withColumn("userid", F.when(F.col("_valid"), field(3)))
            .withColumn("adid", F.when(F.col("_valid"), field(4)))
            .drop("_parts"))


# Why a click record is set aside, in the order the tests run.
REJECTION_REASONS = ["empty", "too_few_fields", "bad_time", "empty_field"]


def with_rejection_reason(df: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add ``reason``: why the record is not a valid click, null when it is one.

    ``empty``: no text, or only spaces; ``too_few_fields``: fewer than five
    space-separated fields; ``bad_time``: the first field is not a run of
    ASCII digits that a timestamp can hold; ``empty_field``: an empty area, city, user
    or ad, as a doubled space makes.  The reason is null exactly for the
    records ``with_click_fields`` marks valid.
    """
    df = with_computed(df, _parts=F.split(F.col(value_col), " ", -1))
    parts, value = F.col("_parts"), F.col(value_col)
    first = F.get(parts, 0)
    empty_field = ((F.length(F.get(parts, 1)) == 0) | (F.length(F.get(parts, 2)) == 0)
                   | (F.length(F.get(parts, 3)) == 0) | (F.length(F.get(parts, 4)) == 0))
    reason = (F.when(value.isNull() | (F.trim(value) == ""), F.lit("empty"))
              .when(F.size(parts) < 5, F.lit("too_few_fields"))
              .when(~is_digits(first) | time_ms(first).isNull(), F.lit("bad_time"))
              .when(empty_field, F.lit("empty_field")))
    return df.withColumn("reason", reason).drop("_parts")


def event_day(ts_ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond value as ``yyyy-MM-dd``."""
    return F.date_from_unix_date(F.floor(ts_ms / F.lit(MS_PER_DAY)).cast("int")).cast("string")


def event_minute(ts_ms: Column) -> Column:
    """The epoch-millisecond value truncated to its minute (still in ms)."""
    return F.floor(ts_ms / F.lit(MS_PER_MINUTE)) * F.lit(MS_PER_MINUTE)


def minute_label(minute_ms: Column) -> Column:
    """``HH:mm`` of a UTC minute given in epoch milliseconds."""
    minute_of_day = F.pmod(F.floor(minute_ms / F.lit(MS_PER_MINUTE)), F.lit(1440)).cast("int")

    def two_digits(n: Column) -> Column:
        return F.lpad(n.cast("string"), 2, "0")

    # Trends label millions of minutes, and a format string is parsed anew for each.
    return F.concat(two_digits((minute_of_day / 60).cast("int")), F.lit(":"), two_digits(minute_of_day % 60))


def arrival_batch(ts: Column, batch_seconds: int = 3) -> Column:
    """Micro-batch number of an arrival timestamp: floor(epoch seconds / length)."""
    return F.floor(F.unix_micros(ts) / F.lit(batch_seconds * 1_000_000)).cast("bigint")


def arrival_day(ts: Column) -> Column:
    """UTC calendar day of an arrival timestamp as ``yyyy-MM-dd``."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MS_PER_DAY * 1000)).cast("int")).cast("string")


def batch_start(batch: Column, batch_seconds: int = 3) -> Column:
    """Start instant of a micro-batch number."""
    return F.timestamp_seconds(batch * F.lit(batch_seconds))
