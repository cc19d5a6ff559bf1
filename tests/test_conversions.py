"""As-of joins, payment attribution and the category report against hand-built rows and brute force."""

from __future__ import annotations

import datetime as dt
import random

from clickforge.operators.asof import as_of_join
from clickforge.plans.conversions import payment_attribution
from clickforge.plans.visits import hot_categories

HOUR_MS = 3_600_000


def test_as_of_join_equals_brute_force(spark):
    rng = random.Random(3)
    keys = ["busy"] * 30 + ["a", "b", "c", None]  # one key holds most rows
    rows = [(rng.choice(keys), rng.choice([None] + list(range(400)) * 2), i) for i in range(600)]
    history = [(rng.choice(keys), rng.choice([None] + list(range(-50, 400)) * 2), rng.choice("pqrs")) for _ in range(300)]
    rows += rows[:5]
    expected = []
    for key, at, i in rows:
        able = [(-t, v) for k, t, v in history
                if None not in (k, t, key, at) and k == key and at - 37 <= t <= at]
        expected.append((key, at, i, min(able)[1] if able else None))
    left = spark.createDataFrame(rows, "user string, at long, i int")
    right = spark.createDataFrame(history, "user string, at long, ad string")
    for bucket in (1, 10, 1000):
        found = as_of_join(left, right, "user", "at", "ad", within=37, bucket=bucket)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert as_of_join(left.limit(0), right, "user", "at", "ad", 37).collect() == []
    assert {r.ad for r in as_of_join(left, right.limit(0), "user", "at", "ad", 37).collect()} == {None}


def test_payments_go_to_the_latest_click_within_a_day(spark):
    noon = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
    ms = int(noon.timestamp() * 1000)
    clicks = ([("1", "a", ms - 2 * HOUR_MS), ("1", "b", ms - HOUR_MS), ("1", "c", ms + 1),
               ("2", "a", ms - 24 * HOUR_MS), ("2", "c", ms - 24 * HOUR_MS - 1),
               ("3", "b", ms), ("3", "a", ms), ("4", "c", ms - 25 * HOUR_MS), ("x", "d", ms)]
              + [("9", "a", ms - k) for k in range(500)])
    payments = [(1, noon, "5"), (1, noon, "5"), (1, noon, "6"),  # an exact copy is one payment
                (2, noon, "5"), (2, noon + dt.timedelta(microseconds=1), "5"),  # the second is too late
                (3, noon, "7"), (4, noon, "7"), (5, noon, "7"), (1, noon, None), (1, noon, "")]
    payments += [(9, noon + dt.timedelta(seconds=k), "1") for k in range(200)]
    found = payment_attribution(spark.createDataFrame(clicks, "userid string, adid string, ts_ms long"),
                                spark.createDataFrame(payments, "user_id long, action_time timestamp, pay_product_ids string"))
    assert {r.adid: (r.clicks, r.payments, r.payers) for r in found.collect()} == {
        "a": (503, 202, 3), "b": (2, 2, 1), "c": (3, 0, 0), "d": (1, 0, 0)}


def test_hot_categories_share_ranks_and_list_their_busiest_sessions(spark):
    rows = ([("s1", 1, None, None)] * 3 + [("s2", 1, None, None)] * 3 + [("s3", 1, " 2, 3,,2", "2")]
            + [("s1", -1, "3", "3"), ("s1", None, "", None), ("s4", -1, "4", None), ("s4", -1, "5", None)])
    actions = spark.createDataFrame(
        rows, "session_id string, click_category_id long, order_category_ids string, pay_category_ids string")
    found = {r.category_id: (r.clicks, r.orders, r.payments, r.rank, [tuple(s) for s in r.top_sessions])
             for r in hot_categories(actions, n=4, sessions=2).collect()}
    assert found == {"1": (7, 0, 0, 1, [("s1", 3), ("s2", 3)]), "2": (0, 2, 1, 2, []), "3": (0, 2, 1, 2, []),
                     "4": (0, 1, 0, 4, []), "5": (0, 1, 0, 4, [])}
    assert hot_categories(actions.limit(0)).collect() == []
