"""Text-shaped sinks: lines, tab-separated records, fixed file counts,
prefix-partitioned output and Hadoop sequence files."""

from __future__ import annotations

import io
import pickle
from collections.abc import Iterable

from pyspark.serializers import AutoBatchedSerializer, CPickleSerializer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.sources.files import entry_names


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite",
                column: str = "value") -> None:
    """Write one string column as newline-terminated UTF-8 lines."""
    lines.select(F.col(column).alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def tsv_line(columns: list[str], null_token: str | None = None) -> Column:
    """Tab-joined text of the columns.

    Unlike ``concat_ws``, a null never shifts later fields: it becomes
    ``null_token`` (or the whole line is null when no token is given).
    """
    parts = [F.col(c).cast("string") for c in columns]
    if null_token is not None:
        parts = [F.coalesce(p, F.lit(null_token)) for p in parts]
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit("\t"), p)
    return out


def write_tsv(df: DataFrame, path: str, columns: list[str] | None = None,
              null_token: str | None = "null", mode: str = "overwrite") -> None:
    """Write rows as tab-separated lines without a header."""
    cols = columns or df.columns
    write_lines(df.select(tsv_line(cols, null_token).alias("value")), path, mode)


def write_n_files(df: DataFrame, path: str, n: int, columns: list[str] | None = None) -> None:
    """Write rows as tab-separated lines in exactly ``n`` part files.

    Spark writes no file for a part without rows, which a small input can
    leave; empty files make up the number.
    """
    write_tsv(df.repartition(n), path, columns)
    for _ in range(n - len(entry_names(df.sparkSession, path))):
        write_tsv(df.limit(0), path, columns, mode="append")


def write_partitioned_tsv(df: DataFrame, path: str, by: str,
                          columns: list[str] | None = None, values: Iterable = ()) -> None:
    """Write rows as tab-separated lines, one output directory per value of ``by``.

    Each of ``values`` gets its directory even if no row holds it.

    Rows are not shuffled by ``by``: a few values (five prefix buckets, one
    of them holding most rows) would leave one task per value.  Every task
    writes its own file into each directory whose value it holds instead.
    """
    cols = columns or [c for c in df.columns if c != by]
    (df.select(tsv_line(cols, "null").alias("value"), by)
     .write.mode("overwrite").option("lineSep", "\n").partitionBy(by).text(path))
    written = entry_names(df.sparkSession, path)
    for value in values:
        if f"{by}={value}" not in written:
            write_tsv(df.limit(0), f"{path}/{by}={value}", cols)


class _LongPickler(pickle._Pickler):
    """Pickles every whole number as a long, where the usual form depends on its size."""

    dispatch = {**pickle._Pickler.dispatch,
                int: lambda self, value: self.write(pickle.LONG1 + b"\x08" + value.to_bytes(8, "little", signed=True))}


class _LongSerializer(CPickleSerializer):
    def dumps(self, obj) -> bytes:
        out = io.BytesIO()
        _LongPickler(out, 3).dump(obj)
        return out.getvalue()


def write_sequence_file(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write (key, value) pairs as a Hadoop sequence file of text keys and 64-bit values.

    All values of such a file have one type, which Spark derives from each
    number on its own, so they leave Python as longs.
    """
    pairs = df.select(key, F.col(value).cast("long")).rdd.map(tuple)
    longs = pairs._reserialize(AutoBatchedSerializer(_LongSerializer()))
    df.sparkSession.sparkContext._jvm.PythonRDD.saveAsSequenceFile(longs._jrdd, True, path, None)
