"""Batch jobs on small inputs built here, with odd rows, and their physical plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickforge.operators.aggregates import count_by_record, seeded_fold, seeded_slice_sum
from clickforge.operators.ranking import beyond_top_n, first_n, top_n_per_group
from clickforge.plans import ad_clicks, hot_products, orders, phone_traffic, tokens, users


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rank_ties_share_and_leave_gaps(spark):
    df = spark.createDataFrame([("x", p, c) for p, c in
                                [("a", 9), ("b", 7), ("c", 5), ("d", 5), ("e", 1)]],
                               "area string, product_name string, click_cnt long")
    top = top_n_per_group(df, ["area"], [F.col("click_cnt").desc()], 3)
    assert sorted((r.product_name, r.rank) for r in top.collect()) == [
        ("a", 1), ("b", 2), ("c", 3), ("d", 3)]
    rest = beyond_top_n(df, ["area"], [F.col("click_cnt").desc()], 3).collect()
    assert [(r.product_name, r.rank) for r in rest] == [("e", 5)]
    assert "WindowGroupLimit" in plan_of(top)


def _visit(user, product, city, day="2026-03-02"):
    return (day, user, "s" * 32, 1, dt.datetime(2026, 3, 2, 1, 0, tzinfo=dt.timezone.utc), None,
            1, product, None, None, None, None, city)


VISIT_SCHEMA = ("action_date string, user_id long, session_id string, page_id long, "
                "action_time timestamp, search_keyword string, click_category_id long, "
                "click_product_id long, order_category_ids string, order_product_ids string, "
                "pay_category_ids string, pay_product_ids string, city_id long")


def test_hot_products_on_built_rows(spark):
    # Product 0 is a real click; -1 and null are not.  Product 2 is listed twice
    # under two names, city 9 is missing from the city table, city 3 has no area.
    visits = spark.createDataFrame(
        [_visit(1, 1, 1), _visit(1, 1, 1), _visit(2, 1, 2), _visit(3, 0, 1), _visit(3, -1, 1),
         _visit(4, None, 1), _visit(5, 2, 1), _visit(6, 1, 9), _visit(7, 1, 3), _visit(7, 1, None)],
        VISIT_SCHEMA)
    products = spark.createDataFrame([(0, "Zero"), (1, "One"), (2, "Two"), (2, "two ")],
                                     "product_id long, product_name string")
    cities = spark.createDataFrame([(1, "Alpha", "North"), (2, "Beta", "North"),
                                    (3, "Gamma", None)],
                                   "city_id long, city_name string, area string")
    report = hot_products.hot_products_report(visits, products, cities)
    got = sorted((r.area or "", r.product_name, r.click_cnt, r.city_remark, r.rank)
                 for r in report.collect())
    assert got == [("", "One", 1, "Gamma 100%", 1),
                   ("North", "One", 3, "Alpha 66%, Beta 33%", 1),
                   ("North", "Two", 1, "Alpha 100%", 2),
                   ("North", "Zero", 1, "Alpha 100%", 2),
                   ("North", "two ", 1, "Alpha 100%", 2)]
    assert "BroadcastHashJoin" in plan_of(report)
    assert "BatchEvalPython" not in plan_of(report) and "ArrowEvalPython" not in plan_of(report)
    in_sql = hot_products.hot_products_report_sql(spark, visits, products, cities)
    assert sorted((r.area or "", r.product_name, r.click_cnt, r.city_remark, r.rank)
                  for r in in_sql.collect()) == got
    assert "BroadcastHashJoin" in plan_of(in_sql) and "WindowGroupLimit" in plan_of(in_sql)


def test_order_enrichment_last_name_wins_and_strategies_agree(spark):
    # Made-up order and product lines, including a bad amount and a blank line.
    lines = spark.createDataFrame(
        [("order_a.txt", 1, "o1\tp1\t2"), ("order_a.txt", 2, "o2\tp9\t1"),
         ("order_a.txt", 3, "o3\tp1\tx"), ("order_a.txt", 4, "   "),
         ("prod_a.txt", 1, "p1\told"), ("prod_a.txt", 2, ""), ("prod_a.txt", 3, "p1\tnew"),
         ("prod_a.txt", 4, "p2\tunused"), ("prod_a.txt", 5, "\tnameless")],
        "file_name string, line_no long, line string")
    good, bad = orders.tag_lines(lines)
    assert sorted((r.file_name, r.line_no) for r in bad.collect()) == [
        ("order_a.txt", 3), ("prod_a.txt", 5)]
    names = orders.latest_product_names(good)
    by_map = orders.enrich_orders(orders.orders_of(good), names, "broadcast")
    by_key = orders.enrich_orders(orders.orders_of(good), names, "shuffle")
    salted = orders.enrich_orders(orders.orders_of(good), names, "salted")
    expected = [("o1", "new", 2), ("o2", None, 1)]
    assert sorted((tuple(r) for r in by_map.collect()), key=str) == expected
    assert sorted((tuple(r) for r in by_key.collect()), key=str) == expected
    assert sorted((tuple(r) for r in salted.collect()), key=str) == expected
    assert "BroadcastHashJoin" in plan_of(by_map)
    assert "SortMergeJoin" in plan_of(by_key) and "SortMergeJoin" in plan_of(salted)


def test_observed_totals_do_not_double(spark, tmp_folder):
    rows = spark.createDataFrame([("o1", "p1", 2), ("o2", "p2", 5)],
                                 "id string, pid string, amount int")
    observed, obs = orders.observe_order_totals(rows)
    observed.write.mode("overwrite").parquet(tmp_folder + "/a")
    first = dict(obs.get)
    observed.write.mode("overwrite").parquet(tmp_folder + "/b")
    assert first == {"orders": 2, "amount_total": 7} and dict(obs.get) == first


def test_seeded_folds(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4), (5, None)], "id long, v long")
    assert seeded_fold(df, "v", 10, 2).first().total == 40
    # Slices 0..3 by id mod 4; slice 0 holds only id 4, every slice adds its seed.
    sliced = df.withColumn("slice", F.col("id") % 4)
    assert seeded_slice_sum(sliced, "v", "slice", 10, 4).first().total == 10 * 5 + 10
    assert seeded_slice_sum(sliced.where("id < 3"), "v", "slice", 10, 4).first().total == 53


def test_smallest_and_first_n(spark):
    df = spark.createDataFrame([(4,), (2,), (3,), (1,), (None,), (2,)], "age long")
    got = [tuple(r) for r in users.smallest_ages(df, 3).collect()]
    assert sorted(got) == [(1, 1), (2, 2), (3, 2)]
    assert "TakeOrderedAndProject" in plan_of(first_n(df, [F.col("age")], 3))


def test_repeated_records_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "id long, v string")
    got = sorted((r.id, r.v, r.copies) for r in count_by_record(df, "copies").collect())
    assert got == [(1, None, 2), (2, "a", 1)]


def test_prefix_function_registered_for_sql(spark):
    df = spark.createDataFrame([(1, " Ann "), (2, None), (3, "Łukasz")],
                               "user_id long, username string")
    got = sorted(users.prefixed_usernames(df).collect(), key=lambda r: r.user_id)
    assert [r.label for r in got] == ["Name: Ann ", None, "Name:Łukasz"]
    assert spark.sql("SELECT prefix_name('x')").first()[0] == "Name:x"


def test_word_counts_on_built_rows(spark):
    lines = spark.createDataFrame([("red fox",), ("red hen",), ("",), ("  ",),
                                   (" a  b  ",), ("Data data.",)], "line string")
    got = dict((r.word, r["count"]) for r in tokens.word_count(lines).collect())
    assert got == {"red": 2, "fox": 1, "hen": 1, "": 3, "a": 1, "b": 1,
                   "Data": 1, "data.": 1}
    chars = dict((r.char, r["count"]) for r in tokens.char_count(lines).collect())
    assert chars[" "] == 10 and chars["e"] == 3 and "" not in chars


def test_frequency_maps_keep_token_free_files(spark):
    lines = spark.createDataFrame([("f1", "a a b"), ("f2", "   "), ("f3", "")],
                                  "source_file string, line string")
    got = {r.source_file: r.freq for r in tokens.word_frequency_map(lines).collect()}
    assert got == {"f1": {"a": 2, "b": 1}, "f2": {}, "f3": {"": 1}}
    merged = spark.createDataFrame([({"a": 1, "b": 2}, {"b": 3, "c": 4})],
                                   "l map<string,bigint>, r map<string,bigint>")
    row = merged.select(tokens.merge_frequency_maps(F.col("l"), F.col("r"))).first()[0]
    assert row == {"a": 1, "b": 5, "c": 4}


# Tests below build made-up click records with this helper.
def _log_rows(values):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return [(None, v, "ad_log", 0, i, base + dt.timedelta(seconds=i)) for i, v in enumerate(values)]


LOG_SCHEMA = ("msg_key string, msg_value string, topic string, kafka_partition int, "
              "kafka_offset long, kafka_ts timestamp")


def test_threshold_is_strict_and_per_day_and_ad(spark):
    day1, day2 = 1772409600000, 1772496000000
    values = ([f"{day1} N C u30 1"] * 30 + [f"{day1} N C u31 1"] * 31
              + [f"{day1} N C u2ads 1"] * 20 + [f"{day1} N C u2ads 2"] * 20
              + [f"{day1} N C u2days 1"] * 20 + [f"{day2} N C u2days 1"] * 20)
    log = spark.createDataFrame(_log_rows(values), LOG_SCHEMA)
    users_over = ad_clicks.users_over_threshold(ad_clicks.valid_clicks(log), 30)
    assert [r.userid for r in users_over.collect()] == ["u31"]


def test_repeated_delivery_counts_once(spark):
    rows = _log_rows(["1772409600000 N C u 1", "1772409600000 N C u 1"])
    log = spark.createDataFrame(rows + [rows[0]], LOG_SCHEMA)
    counts = ad_clicks.daily_user_clicks(ad_clicks.valid_clicks(log)).collect()
    assert [(r.dt, r.userid, r.clicks) for r in counts] == [("2026-03-02", "u", 2)]


def test_quarantine_summary_counts_each_record_once(spark):
    # Made-up click records: a repeated delivery, then one record per reason.
    rows = _log_rows(["1772409600000 N C u 1", "", "1772409600000 N C u",
                      "x N C u 1", "1772409600000 N  C u 1", "1772409600000 N C u 1"])
    late = (None, "", "ad_log", 1, 0, dt.datetime(2026, 3, 3, 0, 0, 5, tzinfo=dt.timezone.utc))
    log = spark.createDataFrame(rows + [rows[1], late], LOG_SCHEMA)
    got = sorted(tuple(r) for r in ad_clicks.quarantine_summary(log).collect())
    assert got == [("2026-03-02", "bad_time", 1), ("2026-03-02", "empty", 1),
                   ("2026-03-02", "empty_field", 1), ("2026-03-02", "too_few_fields", 1),
                   ("2026-03-03", "empty", 1)]


def test_arrival_delay_bands_on_band_edges(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    event_ms = 1772409600000  # 2026-03-02T00:00:00Z
    # Made-up clicks arriving at these offsets (seconds) from their event time.
    offsets = [-1, 0, 59.999999, 60, 299, 300, 3_599, 3_600, 21_600, 107_999, 108_000, 200_000]
    rows = [(None, f"{event_ms} N C u 1", "ad_log", 0, i, base + dt.timedelta(seconds=o))
            for i, o in enumerate(offsets)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    clicks = ad_clicks.valid_clicks(log, ["dt", "ts_ms", "kafka_ts"])
    got = {r.delay_band: r.clicks for r in ad_clicks.arrival_delay_bands(clicks).collect()}
    assert got == {"early": 1, "under_1m": 2, "1m_5m": 2, "5m_1h": 2, "1h_6h": 1, "6h_30h": 2,
                   "over_30h": 2}


def test_minute_series_orders_across_midnight(spark):
    log = spark.createDataFrame(_log_rows(["1772496000000 N C u 7", "1772495940000 N C u 7",
                                           "1772495945000 N C u 7"]), LOG_SCHEMA)
    row = ad_clicks.minute_series(ad_clicks.valid_clicks(log)).first()
    assert [(m.hm, m.clicks) for m in row.minutes] == [("23:59", 2), ("00:00", 1)]


def test_store_and_reload_returns_the_stored_rows(spark, tmp_folder):
    from clickforge.sinks.snapshot import store_and_reload

    counts = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "w string").groupBy(
        "w").count()
    stored = store_and_reload(counts, tmp_folder + "/rows")
    assert sorted(stored.collect(), key=str) == sorted(counts.collect(), key=str)
    plan = plan_of(stored)
    assert "FileScan parquet" in plan and "HashAggregate" not in plan


def flow_folder(spark, folder, phones):
    lines = [(f"{i}\t{phone}\t10.0.0.1\t5\t7\t200",) for i, phone in enumerate(phones)]
    spark.createDataFrame(lines, "line string").write.parquet(folder + "/flow_log.parquet")
    return folder


def test_few_phones_still_give_every_file(spark, tmp_folder):
    folder = flow_folder(spark, tmp_folder + "/few", ["13600000001", "13700000002", "13600000003"])
    files = phone_traffic.run_phone_totals_n_files(spark, folder).collect()
    assert len({r.file_name for r in files}) == 5
    assert sum(r.rows for r in files) == 3


def test_every_listed_value_gets_a_directory(spark, tmp_folder):
    from pathlib import Path

    from clickforge.sinks.text import write_partitioned_tsv

    rows = spark.createDataFrame([("13600000001", 0), ("15000000001", 4)], "phone string, bucket int")
    write_partitioned_tsv(rows, tmp_folder + "/buckets", "bucket", values=range(5))
    assert sorted(p.name for p in Path(tmp_folder, "buckets").glob("bucket=*")) == [f"bucket={k}" for k in range(5)]
    assert sorted(tuple(r) for r in spark.read.text(tmp_folder + "/buckets").collect()) == [
        ("13600000001", 0), ("15000000001", 4)]


def test_page_conversion_counts_copies_once_and_session_ends_as_views(spark):
    from datetime import datetime

    from clickforge.plans.visits import page_conversion

    at = [datetime(2026, 3, 2, 23, 59, s) for s in range(4)]
    rows = [("s", 1, at[0]), ("s", 1, at[0]), ("s", 2, at[1]), ("s", 1, at[2]), ("t", 1, at[3])]
    found = page_conversion(spark.createDataFrame(rows, "session_id string, page_id long, action_time timestamp"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2, 1, 3, 1 / 3), (2, 1, 1, 1, 1.0)]


def test_a_second_report_run_leaves_the_first_readable(spark, small_dir):
    first = hot_products.run_hot_products_report(spark, small_dir)
    second = hot_products.run_hot_products_report(spark, small_dir, n=1)
    assert first.count() > second.count() > 0
