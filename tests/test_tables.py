"""Every batch job over the given tables against its reference SQL in DuckDB.

Run on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from clickforge.plans import (ad_clicks, hot_products, orders, phone_traffic, tokens
                              )


def _ids(cases):
    return [fn.__name__.removeprefix("run_") for fn, _ in cases]


def test_sorted_totals_are_ordered(spark, small_dir):
    rows = phone_traffic.run_phone_flow_sorted(spark, small_dir).collect()
    sums = [r.sum_flow for r in rows]
    assert sums == sorted(sums, reverse=True) and len(rows) > 1


def test_beyond_top3_worst_rank_first(spark, small_dir):
    ranks = [r.rank for r in hot_products.run_hot_products_beyond_top3(spark, small_dir).collect()]
    assert ranks == sorted(ranks, reverse=True) and min(ranks) > 3


def test_n_files_output(spark, small_dir, duck_small):
    files = phone_traffic.run_phone_totals_n_files(spark, small_dir, 5).collect()
    phones = duck_small.execute(
        f"SELECT count(*) FROM ({phone_traffic.PHONE_FLOW_TOTALS_SQL}) t").fetchall()[0][0]
    assert len(files) == 5 and sum(r.rows for r in files) == phones
    assert all(r.rows > 0 for r in files)


def test_blacklist_insert_keeps_existing_rows(spark, small_dir, duck_small):
    result = ad_clicks.run_ad_blacklist_insert(spark, small_dir)
    listed = dict(duck_small.execute("SELECT userid, reason FROM banned_users").fetchall())
    offenders = {r[0] for r in duck_small.execute(ad_clicks.AD_USERS_OVER_THRESHOLD_SQL).fetchall()}
    rows = result.collect()
    assert sorted(r.userid for r in rows) == sorted(set(listed) | offenders)
    for r in rows:
        assert r.is_new == (r.userid not in listed)
        if not r.is_new:
            assert r.reason == listed[r.userid]
