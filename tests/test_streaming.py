"""Streaming jobs replayed from files written here, several micro-batches each."""

from __future__ import annotations

import datetime as dt
import os
import pathlib

import pytest
from pyspark.sql import functions as F

from clickforge.functions.adlog import event_day
from clickforge.plans.ad_clicks import valid_clicks
from clickforge.sources.tables import read_table
from clickforge.streaming import jobs
from clickforge.streaming import word_counts as wc

DRAIN = {"availableNow": True}
LOG_SCHEMA = ("msg_key string, msg_value string, topic string, kafka_partition int, "
              "kafka_offset long, kafka_ts timestamp")
T0 = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)
DAY_MS = 1772409600000  # 2026-03-02T00:00:00Z


class Topic:
    """A landing folder fed one Parquet file per delivered batch."""

    def __init__(self, spark, folder):
        self.spark, self.path, self.offset = spark, os.path.join(folder, "landing"), 0

    def deliver(self, values, second, user=None, offsets=None):
        rows = []
        for i, value in enumerate(values):
            offset = offsets[i] if offsets else self.offset + i
            rows.append((user, value, "ad_log", 0, offset, T0 + dt.timedelta(seconds=second)))
        if not offsets:
            self.offset += len(values)
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path)

    def stream(self):
        return (self.spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", "1")
                .parquet(self.path))


def clicks(n, user="u1", ad="1", day_ms=DAY_MS + 3_600_000):
    """``n`` made-up click records of one user on one ad."""
    return [f"{day_ms} North Alpha {user} {ad}"] * n


def test_each_run_reports_its_own_figures(spark, tmp_folder):
    topic, state = Topic(spark, tmp_folder), os.path.join(tmp_folder, "state")
    listed = spark.createDataFrame([("u9",)], "userid string")

    def run():
        return jobs.continue_click_stream(topic.stream(), listed, state)

    topic.deliver(clicks(25) + clicks(2, user="u9") + ["bad"], 0)
    assert run() == {"accepted": 25, "blocked": 2, "invalid": 1, "new_bans": 0}
    topic.deliver(clicks(6), 3)
    topic.deliver(clicks(4) + clicks(1, user="u2"), 6)
    topic.deliver(clicks(6), 3, offsets=list(range(28, 34)))  # delivered again
    assert run() == {"accepted": 7, "blocked": 4, "invalid": 0, "new_bans": 1}

    def tables():
        return sorted(str(p.relative_to(state)) for p in pathlib.Path(state, "tables").rglob("*.parquet") if "batch_id=-1" not in str(p))

    before = tables()
    assert run() == {"accepted": 0, "blocked": 0, "invalid": 0, "new_bans": 0}
    assert tables() == before


LINE_SCHEMA = "source_file string, line_no long, arrived_at timestamp, line string"


def feed(spark, folder, batches):
    path = os.path.join(folder, "feed")
    n = 0
    for second, lines in batches:
        rows = [("f", n + i, T0 + dt.timedelta(seconds=second), s) for i, s in enumerate(lines)]
        n += len(lines)
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(path)


def test_batch_and_running_counts(spark, tmp_folder):
    lines = feed(spark, tmp_folder, [(0, ["a b"]), (3, ["a"])])
    out_b, out_r = os.path.join(tmp_folder, "b"), os.path.join(tmp_folder, "r")
    wc.start_batch_counts(lines, out_b, os.path.join(tmp_folder, "cb"),
                          trigger=DRAIN).awaitTermination()
    wc.start_running_counts(lines, out_r, os.path.join(tmp_folder, "cr"),
                            trigger=DRAIN).awaitTermination()
    per_batch = sorted((r.batch_start.second, r.word, r["count"])
                       for r in wc.read_batch_counts(spark, out_b).collect())
    assert per_batch == [(0, "a", 1), (0, "b", 1), (3, "a", 1)]
    running = spark.read.parquet(out_r)
    last = running.where(F.col("batch_id") == running.agg(F.max("batch_id")).first()[0])
    assert sorted((r.word, r["count"]) for r in last.collect()) == [("a", 2), ("b", 1)]


def test_sliding_window_holds_a_token_twice(spark, tmp_folder):
    lines = feed(spark, tmp_folder, [(7, ["x"])])
    out = os.path.join(tmp_folder, "s")
    wc.start_sliding_counts(lines, out, os.path.join(tmp_folder, "c"),
                            trigger=DRAIN).awaitTermination()
    starts = sorted(r.window_start.second for r in wc.read_sliding_counts(spark, out).collect())
    assert starts == [0, 6]


def test_running_counts_resume_after_restart(spark, tmp_folder):
    path = os.path.join(tmp_folder, "feed")
    out, ckpt = os.path.join(tmp_folder, "out"), os.path.join(tmp_folder, "ckpt")

    def append(second, lines):
        rows = [("f", second, T0 + dt.timedelta(seconds=second), s) for s in lines]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(path)

    def run():
        stream = spark.readStream.schema(LINE_SCHEMA).parquet(path)
        wc.start_running_counts(stream, out, ckpt, trigger=DRAIN).awaitTermination()

    append(0, ["a b", "a"])
    run()
    append(3, ["b c"])
    run()
    run()
    got = sorted(tuple(r) for r in wc.read_running_counts(spark, out).collect())
    assert got == [("a", 2), ("b", 2), ("c", 1)]
    newest_only = wc.read_running_counts(spark, out, complete=True)
    assert sorted(tuple(r) for r in newest_only.collect()) == got


@pytest.mark.parametrize("unit,expected", [("word", {"a": 3, "b": 1}), ("char", {"a": 3, " ": 1, "b": 1})])
def test_queue_style_counts_sum_over_batches(spark, tmp_folder, unit, expected):
    lines = feed(spark, tmp_folder, [(0, ["a b"]), (1, ["a"]), (2, ["a"])])
    out = os.path.join(tmp_folder, "q")
    exploded = wc.units(lines, unit)
    wc.start_value_counts(exploded, unit, out, os.path.join(tmp_folder, "c"),
                          trigger=DRAIN).awaitTermination()
    got = {r[unit]: r["count"] for r in wc.read_value_counts(spark, out, unit).collect()}
    assert got == expected


def test_event_day_of_late_record(spark):
    df = spark.createDataFrame([(DAY_MS - 1,)], "ms long")
    assert df.select(event_day(F.col("ms"))).first()[0] == "2026-03-01"


class _FlakyQuery:
    """Stands in for a started query; each run takes the next outcome (True: connection drops)."""

    def __init__(self, outcomes):
        self.outcomes = outcomes

    def awaitTermination(self):
        if self.outcomes.pop(0):
            raise RuntimeError("connection reset")


def test_reconnecting_runner_restarts_until_a_run_ends():
    from clickforge.sources.socket import run_with_reconnect

    outcomes = [True, True, False]
    starts = []

    def start():
        starts.append(1)
        return _FlakyQuery(outcomes)

    run_with_reconnect(start, attempts=5, wait_seconds=0)
    assert len(starts) == 3

    always = [True] * 3
    with pytest.raises(RuntimeError):
        run_with_reconnect(lambda: _FlakyQuery(always), attempts=3, wait_seconds=0)
    assert always == []


def test_an_empty_click_log_gives_empty_tables(spark, small_dir, tmp_folder):
    from clickforge.plans.ad_clicks import run_ad_totals_compact, run_ad_totals_upsert_add
    from clickforge.streaming import jobs

    folder = tmp_folder + "/empty"
    for name in ("ad_click_log", "banned_users"):
        read_table(spark, small_dir, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    for job in (jobs.run_ad_realtime_app, jobs.run_ad_stream_area_city_totals, jobs.run_ad_stream_trend,
                jobs.run_ad_stream_blacklist_filter, jobs.run_ad_stream_batch_counts,
                run_ad_totals_upsert_add, run_ad_totals_compact):
        assert job(spark, folder).collect() == []
