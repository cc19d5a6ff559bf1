"""Shop and customer reports, lookups and the sequence file against hand-built rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from clickforge.functions.flow import OTHER_BUCKET, PREFIX_BUCKETS
from clickforge.plans import ad_clicks, customers, hot_products, phone_traffic, shop, visits
from clickforge.sinks.text import write_sequence_file
from clickforge.sources.files import read_sequence_file

NOON = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
MINUTE_MS = 60_000
VISITS = ("action_date string, user_id long, session_id string, page_id long, action_time timestamp, "
          "search_keyword string, click_category_id long, click_product_id long, order_category_ids string, "
          "order_product_ids string, pay_category_ids string, pay_product_ids string, city_id long")


def visit(user=1, session="s1", minute=0, category=-1, product=-1, orders=(None, None), pays=(None, None), city=1,
          day="2026-03-05", term=None):
    """A made-up row of the visit log."""
    return (day, user, session, 1, NOON + dt.timedelta(minutes=minute), term, category, product, *orders, *pays, city)


def table(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def test_funnel_counts_only_later_steps(spark):
    rows = [visit(minute=1, category=7), visit(minute=2, orders=("7,7", "1")), visit(minute=3, pays=(" 7 ", "1")),
            visit(session="s2", minute=5, category=7), visit(session="s2", minute=5, orders=("7", "1")),  # not later
            visit(session="s2", minute=6, pays=("7", "1")),
            visit(session="s3", minute=1, pays=("7", "1")), visit(session="s3", minute=0, category=7),
            visit(session="s3", minute=2, orders=("7,8", "1"))]  # paid before the order, 8 never clicked
    assert table(shop.purchase_funnel(spark.createDataFrame(rows, VISITS))) == [("7", 3, 2, 1)]


def test_rollup_tells_unknown_areas_from_subtotals(spark):
    cities = spark.createDataFrame([(1, "North"), (2, None)], "city_id long, area string")
    rows = [visit(product=5), visit(product=5), visit(user=2, session="s2", city=2, orders=("1", "1")),
            visit(user=2, session="s3", city=None, pays=("1", "1")), visit(user=2, session="s3", city=9)]
    found = table(shop.shop_activity_rollup(spark.createDataFrame(rows, VISITS), cities))
    day = "2026-03-05"
    assert found == sorted([
        (0, None, None, None, 2, 3, 1, 1, 1), (1, day, None, None, 2, 3, 1, 1, 1),
        (2, day, "North", None, 1, 1, 1, 0, 0), (2, day, None, None, 1, 2, 0, 1, 1),
        (3, day, "North", 1, 1, 1, 1, 0, 0), (3, day, None, 2, 1, 1, 0, 1, 0),
        (3, day, None, None, 1, 1, 0, 0, 1), (3, day, None, 9, 1, 1, 0, 0, 0)], key=str)
    assert table(shop.shop_activity_rollup(spark.createDataFrame([], VISITS), cities)) == []


def test_pairs_of_products_and_their_lift(spark):
    rows = [visit(minute=k, orders=("1", ids)) for k, ids in enumerate(["b, a,a", "a,b,c", "c", ",", "a"])]
    found = table(shop.products_ordered_together(spark.createDataFrame(rows + rows[:1], VISITS)))
    assert found == [("a", "b", 2, 3, 2, 4 * 2 / 6), ("a", "c", 1, 3, 2, 4 / 6), ("b", "c", 1, 2, 2, 1.0)]


def test_profile_has_a_row_for_every_account(spark):
    users = spark.createDataFrame([(1,), (1,), (2,), (3,)], "user_id long")
    rows = [visit(category=4), visit(category=4), visit(minute=1, category=9), visit(minute=2, session="s2", product=3),
            visit(user=8)]
    clicks = spark.createDataFrame([("2", NOON), ("2", NOON), ("7", NOON)], "userid string, ts timestamp")
    banned = spark.createDataFrame([("3",), ("x",)], "userid string")
    found = customers.user_activity_profile(users, spark.createDataFrame(rows, VISITS), clicks, banned)
    at = F.unix_seconds("last_seen") - int(NOON.timestamp())
    assert table(found.withColumn("last_seen", at)) == [
        (1, 2, 1, 0, 0, 4, 0, 120, False), (2, 0, 0, 0, 0, None, 2, 0, False), (3, 0, 0, 0, 0, None, 0, None, True)]


def test_click_sessions_part_at_longer_pauses_only(spark):
    minutes = {"u": [0, 30, 60.001, 90, 90, 200], "v": [29, 31]}
    clicks = [(user, str(int(m) % 2), int(m * MINUTE_MS)) for user, times in minutes.items() for m in times]
    found = customers.ad_click_sessions(spark.createDataFrame(clicks, "userid string, adid string, ts_ms long"))
    assert table(found.select("userid", F.unix_millis("started_at"), F.unix_millis("ended_at"), "clicks", "ads")) == [
        ("u", 0, 30 * MINUTE_MS, 2, 1), ("u", 200 * MINUTE_MS, 200 * MINUTE_MS, 1, 1),
        ("u", int(60.001 * MINUTE_MS), 90 * MINUTE_MS, 3, 1), ("v", 29 * MINUTE_MS, 31 * MINUTE_MS, 2, 1)]


def test_search_terms_and_returning_visitors(spark):
    rows = ([visit(user=u, term=t) for u, t in ((1, " Red  Shoe"), (2, "red\tshoe "), (2, "RED shoe"), (1, "hat"), (3, " "))]
            + [visit(user=1, minute=1440), visit(user=3, minute=2880)])
    actions = spark.createDataFrame(rows, VISITS)
    assert table(visits.search_terms_daily(actions, 1), "term", "users", "rank") == [("red shoe", 2, 1)]
    assert table(visits.visitor_retention(actions), "first_day", "days_later", "active_users", "new_users") == [
        ("2026-03-05", 0, 3, 3), ("2026-03-05", 1, 1, 3), ("2026-03-05", 2, 1, 3)]


def test_ad_reports_per_area_and_user(spark):
    clicks = spark.createDataFrame(
        [("d1", "North", ad, user) for ad, user in (("1", "7"), ("1", "7"), ("2", "8"), ("2", "x"), ("3", "7"), ("4", "9"))],
        "dt string, area string, adid string, userid string")
    assert table(ad_clicks.area_top_ads_daily(clicks, 2)) == [("d1", "North", "1", 2, 1), ("d1", "North", "2", 2, 1)]
    users = spark.createDataFrame([(7, 30), (7, 30), (8, None)], "user_id long, age long")
    assert table(ad_clicks.user_clicks_with_age(clicks, users)) == [("7", 3, 30), ("8", 1, None), ("9", 1, 0), ("x", 1, 0)]


def test_published_records(spark):
    clicks = spark.createDataFrame([("7", "1000 North Alpha 7 1 more text")], "userid string, msg_value string")
    assert table(ad_clicks.publish_frame(clicks, "clean")) == [("7", "1000 North Alpha 7 1", "clean")]
    records = spark.createDataFrame([("a North b", None), ("a north b", None), (None, None), ("a North b", 5)],
                                    "msg_value string, requested_partition int")
    assert table(ad_clicks.routed_frame(records, "t", "North")) == [
        ("a North b", 0, "t"), ("a North b", 5, "t"), ("a north b", 1, "t"), (None, 1, "t")]


def test_hot_products_of_each_day(spark):
    rows = [visit(product=1), visit(product=1, city=2), visit(product=2), visit(product=2, day="2026-03-06"), visit(product=-1)]
    products = spark.createDataFrame([(1, "pen"), (2, "ink")], "product_id long, product_name string")
    cities = spark.createDataFrame([(1, "Alpha", "North"), (2, "Beta", "North")], "city_id long, city_name string, area string")
    found = hot_products.hot_products_daily(spark.createDataFrame(rows, VISITS), products, cities, n=1)
    assert table(found, "action_date", "area", "product_name", "click_cnt", "rank") == [
        ("2026-03-05", "North", "pen", 2, 1), ("2026-03-06", "North", "ink", 1, 1)]


def test_traffic_per_prefix_bucket(spark):
    flows = spark.createDataFrame([("13600000001", 1, 2), ("13600000001", 3, 4), ("13600000002", 5, 6), ("1", 7, 8)],
                                  "phone string, up_flow long, down_flow long")
    assert table(phone_traffic.bucket_totals(flows)) == [(PREFIX_BUCKETS["136"], 2, 9, 12, 21), (OTHER_BUCKET, 1, 7, 8, 15)]


def test_sequence_file_keeps_small_and_large_numbers(spark, tmp_folder):
    rows = [("a", 1), ("b", 3_000_000_000), ("c", -(1 << 62)), ("", 0)]
    path = os.path.join(tmp_folder, "pairs")
    write_sequence_file(spark.createDataFrame(rows, "word string, n long").repartition(3), path, "word", "n")
    assert table(read_sequence_file(spark, path, "word string, n bigint")) == sorted(rows)
