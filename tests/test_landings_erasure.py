"""Clicks joined with later shop actions from two streams, and the erasure of users.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickforge.operators.asof import as_of_join
from clickforge.plans.erasure import ERASURE_SQL, erase_users, run_user_data_erasure
from clickforge.streaming.jobs import DRAIN, run_ad_stream_landings
from clickforge.streaming.landings import LANDINGS_SQL, read_landings, start_landings
from oracle import assert_same, duck

LOG = "topic string, kafka_partition int, kafka_offset long, msg_value string"
ACTIONS = "user_id long, session_id string, action_time timestamp"
NIGHT = dt.datetime(2026, 3, 5, 23, 50, tzinfo=dt.timezone.utc)


def click(offset: int, user: str, minutes: float) -> tuple:
    at = NIGHT + dt.timedelta(minutes=minutes)
    return "log", 0, offset, f"{int(at.timestamp() * 1000)} north town {user} ad{offset}"


def action(user: int | None, session: str | None, minutes: float, micros: int = 0) -> tuple:
    return user, session, NIGHT + dt.timedelta(minutes=minutes, microseconds=micros)


def test_clicks_land_whatever_arrives_first(spark, tmp_folder):
    deliveries = [
        ([click(1, "1", 0), click(2, "2", 0), click(3, "3", 0), click(1, "1", 0), ("log", 0, 9, "bad"), ("log", 0, 8, None)],
         [action(1, "late", 20), action(2, "s", 30), action(3, "s", 30, 1), action(4, "b", 5), action(4, "a", 5),
          action(4, None, 5), action(None, "s", 1)]),
        # An earlier action for click 1, across midnight; a click whose action is known already; a repeated delivery.
        ([click(4, "4", 5), click(5, "4", 6), click(2, "2", 0)], [action(1, "early", 15), action(2, "s", 30)]),
        ([], []),
    ]
    logs, actions = f"{tmp_folder}/log", f"{tmp_folder}/actions"
    counts = []
    for clicks, visits in deliveries:  # the query stops after each delivery and resumes from its checkpoint
        spark.createDataFrame(clicks, LOG).coalesce(1).write.mode("append").parquet(logs)
        spark.createDataFrame(visits, ACTIONS).coalesce(1).write.mode("append").parquet(actions)
        start_landings(spark.readStream.schema(LOG).parquet(logs), spark.readStream.schema(ACTIONS).parquet(actions),
                       f"{tmp_folder}/out", f"{tmp_folder}/checkpoint", trigger=DRAIN).awaitTermination()
        rows = read_landings(spark, f"{tmp_folder}/out").collect()
        counts.append(len(rows))
    minutes = {r.kafka_offset: ((r.landed_at - r.ts).total_seconds() / 60, r.session_id, r.adid) for r in rows}
    assert minutes == {1: (15, "early", "ad1"), 2: (30, "s", "ad2"), 4: (0, "a", "ad4")}
    assert counts == [2, 3, 3]


def test_small_rows_are_not_merged_into_one_task(spark):
    clicks = spark.range(400).selectExpr("cast(id as string) userid", "id * 1000000 at")
    found = as_of_join(clicks, clicks.withColumn("seen", F.col("at")), "userid", "at", "seen", 5)
    tasks = found.select("userid", "seen", F.spark_partition_id().alias("task")).collect()
    assert {r.seen for r in tasks} == {k * 1_000_000 for k in range(400)}
    assert len({r.task for r in tasks}) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_erased_users_leave_every_table_and_nobody_else_does(spark, tmp_folder):
    log = [("1", "5 north town 2 a"), ("2", "5 north town 1 a"), (None, "5  north town 1 a"), (None, None), ("3", "1 1 1"),
           ("3", "5 north town 3 a"), ("3", "5 north town 3 a"), ("01", "")]
    tables = {"ad_click_log": spark.createDataFrame(log, "msg_key string, msg_value string"),
              "visit_actions": spark.createDataFrame([(1, 7), (3, 7), (None, 7)], "user_id long, page_id int"),
              "site_users": spark.createDataFrame([(1,), (1,), (3,)], "user_id long"),
              "user_ad_count": spark.createDataFrame([], "userid string, clicks long")}
    requests = spark.createDataFrame([("1",), ("1",), (None,), ("none",)], "userid string")
    found = erase_users(tables, requests, f"{tmp_folder}/once").collect()
    assert {tuple(r) for r in found} == {("ad_click_log", 8, 3, 5), ("visit_actions", 3, 1, 2), ("site_users", 3, 2, 1),
                                         ("user_ad_count", 0, 0, 0)}
    stored = {name: spark.read.parquet(f"{tmp_folder}/once/{name}.parquet") for name in tables}
    assert sorted(map(tuple, stored["ad_click_log"].collect()), key=str) == sorted(log[3:], key=str)
    assert all(r.rows_erased == 0 for r in erase_users(stored, requests, f"{tmp_folder}/twice").collect())


@pytest.mark.parametrize("run, sql", [(run_ad_stream_landings, LANDINGS_SQL), (run_user_data_erasure, ERASURE_SQL)])
def test_jobs_match_sql(spark, small_dir, odd_dir, run, sql):
    for folder in (small_dir, odd_dir):
        assert_same(run(spark, folder), duck(folder), sql)
