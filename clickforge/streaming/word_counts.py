"""Streaming token and character counts over arriving text lines.

* ``start_batch_counts``: counts within each arrival batch only (nothing is
  carried between batches).  Each micro-batch writes its counts under its own
  id; readers add the pieces of an arrival batch cut across micro-batches.
* ``start_running_counts``: counts since the stream started, kept by Spark's
  state store; every micro-batch emits the total of every key seen so far
  (``complete`` mode) or only the keys it changed (``update`` mode).  With a
  checkpoint location the counts survive a stop and restart.
* ``start_sliding_counts``: counts per sliding window on arrival time, in
  ``update`` mode so the last windows are emitted without waiting for later
  data.  A watermark (optional) bounds the window state.

Every sink writes one ``batch_id=<id>`` folder per micro-batch with overwrite,
so a retried micro-batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickforge.functions.text import code_points, split_tokens


def units(lines: DataFrame, unit: str = "word", line_col: str = "line",
          delimiter: str = " ", keep: list[str] | None = None) -> DataFrame:
    """Explode lines into tokens (``unit="word"``) or code points (``unit="char"``)."""
    pieces = split_tokens(F.col(line_col), delimiter) if unit == "word" else code_points(F.col(line_col))
    return lines.select(*(keep or []), F.explode(pieces).alias(unit))


def _per_batch_writer(path: str, build: Callable[[DataFrame], DataFrame]):
    def write(df: DataFrame, batch_id: int) -> None:
        build(df).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def _start(df: DataFrame, handler, checkpoint: str, trigger: dict | None,
           output_mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "3 seconds"})).start()


def start_batch_counts(lines: DataFrame, out: str, checkpoint: str, unit: str = "word",
                       time_col: str = "arrived_at", batch_seconds: int = 3,
                       trigger: dict | None = None) -> StreamingQuery:
    """Counts per (arrival batch, unit) with no carry-over between batches."""
    def build(df: DataFrame) -> DataFrame:
        start = F.timestamp_seconds(
            F.floor(F.unix_micros(F.col(time_col)) / F.lit(batch_seconds * 1_000_000))
            * F.lit(batch_seconds))
        exploded = units(df.withColumn("batch_start", start), unit, keep=["batch_start"])
        return exploded.groupBy("batch_start", unit).agg(F.count(F.lit(1)).alias("count"))
    return _start(lines, _per_batch_writer(out, build), checkpoint, trigger)


def read_batch_counts(spark: SparkSession, out: str, unit: str = "word") -> DataFrame:
    data = spark.read.parquet(out)
    return data.groupBy("batch_start", unit).agg(F.sum("count").cast("bigint").alias("count"))


def start_running_counts(lines: DataFrame, out: str, checkpoint: str, unit: str = "word",
                         output_mode: str = "complete",
                         trigger: dict | None = None) -> StreamingQuery:
    """Counts per unit since the start, kept in the state store; no key expires."""
    counts = units(lines, unit).groupBy(unit).agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, _per_batch_writer(out, lambda df: df), checkpoint, trigger, output_mode)


def read_running_counts(spark: SparkSession, out: str, unit: str = "word",
                        complete: bool = False) -> DataFrame:
    """The latest emitted count of every unit.

    In ``complete`` mode the newest micro-batch's output holds every total, so
    only that folder is read (a partition filter on ``batch_id``); otherwise
    (``update`` mode) each unit's count comes from the last micro-batch that
    emitted it.
    """
    data = spark.read.parquet(out)
    if complete:
        newest = data.agg(F.max("batch_id")).first()[0]
        return data.where(F.col("batch_id") == F.lit(newest)).select(
            unit, F.col("count").cast("bigint").alias("count"))
    return data.groupBy(unit).agg(F.max_by("count", "batch_id").cast("bigint").alias("count"))


def start_sliding_counts(lines: DataFrame, out: str, checkpoint: str, unit: str = "word",
                         time_col: str = "arrived_at", length: str = "12 seconds",
                         slide: str = "6 seconds",
                         trigger: dict | None = None) -> StreamingQuery:
    """Counts per (sliding window on arrival time, unit) within each micro-batch.

    Window counts add up, so each micro-batch stores its own and readers sum
    them: no state is kept, and a late line still counts in all its windows.
    """
    def build(df: DataFrame) -> DataFrame:
        return (units(df, unit, keep=[time_col])
                .groupBy(F.window(time_col, length, slide).alias("w"), unit)
                .agg(F.count(F.lit(1)).alias("count"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        unit, "count"))
    return _start(lines, _per_batch_writer(out, build), checkpoint, trigger)


def read_sliding_counts(spark: SparkSession, out: str, unit: str = "word") -> DataFrame:
    data = spark.read.parquet(out)
    return data.groupBy("window_start", "window_end", unit).agg(
        F.sum("count").cast("bigint").alias("count"))


def start_transform(lines: DataFrame, out: str, checkpoint: str,
                    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
                    trigger: dict | None = None) -> StreamingQuery:
    """Apply a DataFrame-to-DataFrame function to every micro-batch and store the result."""
    return _start(lines, _per_batch_writer(out, transform), checkpoint, trigger)


def read_transformed(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).drop("batch_id")


def start_value_counts(values: DataFrame, column: str, out: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Rows per value within each micro-batch (a queue drained into batches)."""
    def build(df: DataFrame) -> DataFrame:
        return df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return _start(values, _per_batch_writer(out, build), checkpoint, trigger)


def read_value_counts(spark: SparkSession, out: str, column: str) -> DataFrame:
    """Totals per value over all micro-batches."""
    data = spark.read.parquet(out)
    return data.groupBy(column).agg(F.sum("count").cast("bigint").alias("count"))


def start_console_preview(stream: DataFrame, rows: int = 10,
                          trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of every micro-batch to the console."""
    writer = (stream.writeStream.format("console").option("numRows", str(rows))
              .option("truncate", "false"))
    return writer.trigger(**(trigger or {"processingTime": "3 seconds"})).start()


def start_logged_preview(stream: DataFrame, out: str, checkpoint: str, rows: int = 10,
                         trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of every micro-batch and keep them under ``out``.

    The kept preview (with its micro-batch id) lets an operator look back at
    what was shown; only ``rows`` rows per micro-batch are taken, by design.
    """
    def show_and_keep(df: DataFrame, batch_id: int) -> None:
        head = df.limit(rows)
        head.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        df.sparkSession.read.parquet(f"{out}/batch_id={batch_id}").show(rows, truncate=False)
    return _start(stream, show_and_keep, checkpoint, trigger)


# Reference SQL (DuckDB) over views named after the tables.
_TOKENS_SQL = r"""
  SELECT arrived_at, CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines
"""

BATCH_WORD_COUNTS_SQL = f"""
SELECT make_timestamp((epoch_us(arrived_at) // 3000000) * 3000000) AS batch_start,
       word, count(*)::BIGINT AS count
FROM (SELECT arrived_at, unnest(toks) AS word FROM ({_TOKENS_SQL}) t) w GROUP BY ALL
"""

_SLIDING_SQL = """
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 12) * 1000000) AS window_end,
       {unit}, count(*)::BIGINT AS count
FROM (
  SELECT unnest([w0, w0 - 6]) AS s, {unit}
  FROM (SELECT (epoch_us(arrived_at) // 6000000) * 6 AS w0, {unit} FROM ({source}) u) x
) y GROUP BY ALL
"""

SLIDING_WORD_COUNTS_SQL = _SLIDING_SQL.format(
    unit="word", source=f"SELECT arrived_at, unnest(toks) AS word FROM ({_TOKENS_SQL}) t")

SLIDING_CHAR_COUNTS_SQL = _SLIDING_SQL.format(
    unit="char",
    source="SELECT arrived_at, unnest(string_split(line, '')) AS char FROM text_lines "
           "WHERE line <> ''")

LINES_SQL = "SELECT source_file, line_no, arrived_at, line FROM text_lines"
