"""Record-level building blocks: de-duplication and quarantine of bad rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

# A message-topic record is identified by its topic, partition and offset.
TOPIC_RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]


def distinct_records(df: DataFrame, keys: list[str] = TOPIC_RECORD_KEY,
                     identical_copies: bool = True) -> DataFrame:
    """One row per distinct key; repeated deliveries of a record count once.

    A repeated delivery is an identical copy of its record, so ``distinct``
    over the selected columns keeps one per key; it plans as a hash
    aggregate, where ``dropDuplicates`` (used when copies may differ) needs a
    sort-based one.  Either way the shuffle is on the record position, which
    spreads evenly even when a few users or ads dominate the traffic.
    """
    return df.distinct() if identical_copies else df.dropDuplicates(keys)


def split_valid(df: DataFrame, valid: Column | str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, bad) by a boolean column or expression.

    A null flag counts as bad.
    """
    from pyspark.sql import functions as F

    flag = F.col(valid) if isinstance(valid, str) else valid
    flag = F.coalesce(flag, F.lit(False))
    return df.where(flag), df.where(~flag)


def write_quarantine(bad: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rejected rows, with their raw text and position, for later inspection."""
    bad.write.mode(mode).parquet(path)
