"""Streaming jobs over a table folder, drained to completion.

Each job reads its table as a stream of files (new files in a table directory
become new micro-batches), runs until the available input is processed
(``availableNow``), and returns the table the stream maintained.  In
production the same ``start_*`` functions run with a processing-time trigger
over a message topic or a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.session import work_dir
from clickforge.sources.tables import read_stream_table, read_table
from clickforge.streaming import landings
from clickforge.streaming import word_counts as wc
from clickforge.streaming.ad_pipeline import ALL_OUTPUTS, DEFAULT_THRESHOLD, AdClickPipeline

DRAIN = {"availableNow": True}
LINE_COLUMNS = ["source_file", "line_no", "arrived_at", "line"]
LOG_COLUMNS = ["msg_key", "msg_value", "topic", "kafka_partition", "kafka_offset", "kafka_ts"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_stream_table(spark, folder, "text_lines").select(*LINE_COLUMNS)


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_stream_table(spark, folder, "ad_click_log").select(*LOG_COLUMNS)


def _drain(query) -> None:
    query.awaitTermination()


def run_stream_batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts within each arrival batch of the text stream, nothing carried over."""
    out = work_dir(spark, "stream_batch_words")
    _drain(wc.start_batch_counts(_lines(spark, folder), out, work_dir(spark, "ckpt"),
                                 trigger=DRAIN))
    return wc.read_batch_counts(spark, out).select("batch_start", "word", "count")


def run_stream_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running token counts since the stream started (state store, complete mode)."""
    out = work_dir(spark, "stream_running_words")
    _drain(wc.start_running_counts(_lines(spark, folder), out, work_dir(spark, "ckpt"),
                                   trigger=DRAIN))
    return wc.read_running_counts(spark, out, complete=True)


def run_stream_running_char_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running character counts since the stream started (state store, complete mode)."""
    out = work_dir(spark, "stream_running_chars")
    _drain(wc.start_running_counts(_lines(spark, folder), out, work_dir(spark, "ckpt"),
                                   unit="char", trigger=DRAIN))
    return wc.read_running_counts(spark, out, "char", complete=True)


def run_stream_sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per 12-second window sliding every 6 seconds of arrival time."""
    out = work_dir(spark, "stream_sliding_words")
    _drain(wc.start_sliding_counts(_lines(spark, folder), out, work_dir(spark, "ckpt"),
                                   trigger=DRAIN))
    return wc.read_sliding_counts(spark, out).select("window_start", "window_end", "word",
                                                     "count")


def run_stream_sliding_char_count(spark: SparkSession, folder: str) -> DataFrame:
    """Character counts per 12-second window sliding every 6 seconds of arrival time."""
    out = work_dir(spark, "stream_sliding_chars")
    _drain(wc.start_sliding_counts(_lines(spark, folder), out, work_dir(spark, "ckpt"),
                                   unit="char", trigger=DRAIN))
    return wc.read_sliding_counts(spark, out, "char").select("window_start", "window_end",
                                                             "char", "count")


def run_stream_line_transform(spark: SparkSession, folder: str) -> DataFrame:
    """The text stream passed through a per-micro-batch transformation unchanged."""
    out = work_dir(spark, "stream_lines")
    _drain(wc.start_transform(_lines(spark, folder), out, work_dir(spark, "ckpt"),
                              trigger=DRAIN))
    return wc.read_transformed(spark, out).select(*LINE_COLUMNS)


def run_ad_log_topic_read(spark: SparkSession, folder: str, topic: str = "ad_log") -> DataFrame:
    """The records of ``topic`` as delivered, read from the earliest offset."""
    out = work_dir(spark, "topic_records")
    _drain(wc.start_transform(_log(spark, folder).where(F.col("topic") == F.lit(topic)), out, work_dir(spark, "ckpt"), trigger=DRAIN))
    return wc.read_transformed(spark, out).select(*LOG_COLUMNS)


def run_ad_stream_console_preview(spark: SparkSession, folder: str,
                                  rows: int = 10) -> DataFrame:
    """Shows the first parsed clicks of every micro-batch; returns the shown rows."""
    from clickforge.plans.ad_clicks import PARSED_COLUMNS
    from clickforge.streaming.ad_pipeline import parse_records, with_arrival_batch

    valid, _ = parse_records(with_arrival_batch(_log(spark, folder)))
    out = work_dir(spark, "console_preview")
    _drain(wc.start_logged_preview(valid.select(*PARSED_COLUMNS), out, work_dir(spark, "ckpt"),
                                   rows, trigger=DRAIN))
    return spark.read.parquet(out)


def drain_click_log(log: DataFrame, state: str, listed=None, threshold: int | None = DEFAULT_THRESHOLD,
                    outputs=ALL_OUTPUTS) -> AdClickPipeline:
    """Run a stream of click records through the pipeline until nothing is left, and stop.

    ``state`` is the folder of its tables and checkpoint: a later run with the
    same one continues where the last ended.
    """
    pipeline = AdClickPipeline(log.sparkSession, f"{state}/tables", listed=listed, threshold=threshold, outputs=outputs)
    _drain(pipeline.start(log.select(*LOG_COLUMNS), f"{state}/checkpoint", trigger=DRAIN))
    return pipeline


def _pipeline(spark: SparkSession, folder: str, name: str, use_listed: bool,
              threshold: int | None, outputs=ALL_OUTPUTS, state: str | None = None,
              max_files: int | None = None) -> AdClickPipeline:
    """Drain the click log of a table folder; ``max_files`` bounds a micro-batch."""
    listed = (lambda: read_table(spark, folder, "banned_users", ["userid"])) if use_listed else None
    log = read_stream_table(spark, folder, "ad_click_log", max_files_per_trigger=max_files)
    return drain_click_log(log, state or work_dir(spark, name), listed, threshold, outputs)


def continue_click_stream(log: DataFrame, listed: DataFrame, state: str,
                          threshold: int = DEFAULT_THRESHOLD) -> dict[str, int]:
    """Start the application on the state of its last run, handle what has arrived since, stop, and report.

    Returns what this run alone did: accepted, blocked and invalid records, and
    new bans.  Counts and bans carry over between runs, so the figures of all
    runs add up to those of an uninterrupted one, and a run without new records
    changes no table.
    """
    outputs = {"quarantine", "area_city_totals", "batch_counts", "figures"}
    before = AdClickPipeline(log.sparkSession, f"{state}/tables", outputs=outputs).figures()
    after = drain_click_log(log, state, listed, threshold, outputs).figures()
    return {name: after[name] - before[name] for name in after}


def run_ad_stream_live_bans(spark: SparkSession, folder: str, banned: DataFrame | None = None) -> DataFrame:
    """Accepted and blocked clicks per user, where each ban holds from its own time on.

    ``banned`` (userid, banned_at) is the blacklist; by default that of the folder.
    """
    if banned is None:
        banned = read_table(spark, folder, "banned_users", ["userid", "banned_at"])
    log = read_stream_table(spark, folder, "ad_click_log")
    return drain_click_log(log, work_dir(spark, "ad_live_bans"), banned, None, {"user_outcomes"}).user_outcomes()


def run_ad_realtime_app(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD,
                        state: str | None = None, max_files: int | None = None) -> DataFrame:
    """The full application; returns the accepted totals per (dt, area, city, adid)."""
    pipeline = _pipeline(spark, folder, "ad_app", True, threshold,
                         ALL_OUTPUTS - {"accepted"}, state, max_files)
    return pipeline.area_city_totals().select("dt", "area", "city", "adid", "clicks")


def run_ad_realtime_app_lite(spark: SparkSession, folder: str) -> DataFrame:
    """Listed users dropped, no new bans; returns the totals per (dt, area, city, adid)."""
    pipeline = _pipeline(spark, folder, "ad_app_lite", True, None,
                         {"quarantine", "area_city_totals", "batch_counts"})
    return pipeline.area_city_totals().select("dt", "area", "city", "adid", "clicks")


def run_ad_stream_area_city_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals per (dt, area, city, adid) with no blacklist."""
    pipeline = _pipeline(spark, folder, "ad_area_totals", False, None, {"area_city_totals"})
    return pipeline.area_city_totals().select("dt", "area", "city", "adid", "clicks")


def run_ad_stream_blacklist_update(spark: SparkSession, folder: str,
                                   threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The blacklist the stream maintains: listed users plus each user from its ban batch on."""
    pipeline = _pipeline(spark, folder, "ad_blacklist", True, threshold, {"user_totals"})
    return pipeline.blacklist()


def run_ad_stream_blacklist_filter(spark: SparkSession, folder: str,
                                   threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The accepted click stream: every record that passes the growing blacklist."""
    pipeline = _pipeline(spark, folder, "ad_accepted", True, threshold, {"accepted"})
    return pipeline.accepted().select("kafka_partition", "kafka_offset", "batch", "ts", "area",
                                      "city", "userid", "adid")


def run_ad_stream_batch_counts(spark: SparkSession, folder: str,
                               threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Accepted clicks per arrival batch of the click stream (0 for batches with none)."""
    pipeline = _pipeline(spark, folder, "ad_batch_counts", True, threshold, {"batch_counts"})
    return pipeline.batch_counts()


def run_ad_stream_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per-ad minute trend over the trailing two minutes of arrivals, after the last batch."""
    pipeline = _pipeline(spark, folder, "ad_trend", False, None, {"trend"})
    return pipeline.last_trend()


def run_ad_stream_trend_history(spark: SparkSession, folder: str) -> DataFrame:
    """The same trend as it stood after every 3-second arrival batch."""
    pipeline = _pipeline(spark, folder, "ad_trends", False, None, {"trend"})
    return pipeline.trends()


def run_ad_stream_landings(spark: SparkSession, folder: str, within_minutes: int = 30) -> DataFrame:
    """Ad clicks that bring their user to the shop within half an hour, from two live streams."""
    out = work_dir(spark, "ad_landings")
    actions = read_stream_table(spark, folder, "visit_actions").select("user_id", "session_id", "action_time")
    _drain(landings.start_landings(_log(spark, folder), actions, out, work_dir(spark, "ckpt"), within_minutes, DRAIN))
    return landings.read_landings(spark, out)
