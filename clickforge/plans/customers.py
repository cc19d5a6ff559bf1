"""Views of single users: their profile over all tables, and their ad clicks cut into sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.plans.ad_clicks import load_log, valid_clicks
from clickforge.plans.hot_products import VISIT_COLUMNS
from clickforge.sources.tables import read_table


def user_activity_profile(users: DataFrame, actions: DataFrame, clicks: DataFrame, banned: DataFrame) -> DataFrame:
    """One row per account: sessions, product clicks, orders, payments, favourite category, ad clicks, last sign of life.

    Exact copies of a visit row count once.  Each source is reduced to one row
    per user before the join; ``clicks`` has userid and ts.
    """
    per_category = (actions.distinct().groupBy("user_id", "session_id", "click_category_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("click_product_id") > -1).alias("product_clicks"),
        F.count_if(F.col("order_product_ids") != "").alias("orders"),
        F.count_if(F.col("pay_product_ids") != "").alias("payments"), F.max("action_time").alias("seen")))
    sums = ("product_clicks", "orders", "payments")
    visits = per_category.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions"), *(F.sum(name).alias(name) for name in sums),
        F.max("seen").alias("seen"))
    favourite = (per_category.filter("click_category_id > -1").groupBy("user_id", "click_category_id")
                 .agg(F.sum("rows").alias("rows")).groupBy("user_id")
                 .agg(F.max_by("click_category_id", F.struct("rows", -F.col("click_category_id"))).alias("top_category")))
    ads = clicks.groupBy("userid").agg(F.count(F.lit(1)).alias("ad_clicks"), F.max("ts").alias("clicked"))
    listed = banned.select("userid", F.lit(True).alias("banned")).distinct()
    return (users.select("user_id", F.col("user_id").cast("string").alias("userid")).distinct()
            .join(visits, "user_id", "left").join(favourite, "user_id", "left")
            .join(ads, "userid", "left").join(listed, "userid", "left")
            .fillna(0, ["sessions", *sums, "ad_clicks"]).fillna(False, ["banned"])
            .select("user_id", "sessions", *sums, "top_category", "ad_clicks",
                    F.greatest("seen", "clicked").alias("last_seen"), "banned"))


def ad_click_sessions(clicks: DataFrame, pause_minutes: float = 30) -> DataFrame:
    """Each user's clicks cut where the next one comes more than ``pause_minutes`` later: span, clicks and ads.

    ``clicks`` has userid, adid and ts_ms.  Clicks within one slot of the pause's
    length never part, so a user's clicks are first reduced to one row per slot
    and ad.  The order of a user's slots is all that one task has to hold,
    however many clicks the user has.
    """
    pause = int(pause_minutes * 60_000)
    per_ad = (clicks.groupBy("userid", F.expr(f"ts_ms div {pause}").alias("slot"), "adid")
              .agg(F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"), F.count(F.lit(1)).alias("clicks")))
    order = Window.partitionBy("userid").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > pause, F.lit(True)).cast("int")
    slots = (per_ad.groupBy("userid", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
             .withColumn("begins", begins)
             .select("userid", "slot", F.sum("begins").over(order).alias("session")))
    per_session = (per_ad.join(slots, ["userid", "slot"]).groupBy("userid", "session", "adid")
                   .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("clicks").alias("clicks"))
                   .groupBy("userid", "session")
                   .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("clicks").alias("clicks"),
                        F.count(F.lit(1)).alias("ads")))
    return per_session.select("userid", F.timestamp_millis("first").alias("started_at"),
                              F.timestamp_millis("last").alias("ended_at"), "clicks", "ads")


# Jobs over a table folder.

def run_user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Activity of every account over all tables."""
    return user_activity_profile(read_table(spark, folder, "site_users", ["user_id"]),
                                 read_table(spark, folder, "visit_actions", VISIT_COLUMNS),
                                 valid_clicks(load_log(spark, folder), ["userid", "ts"]),
                                 read_table(spark, folder, "banned_users", ["userid"]))


def run_ad_click_sessions(spark: SparkSession, folder: str, pause_minutes: float = 30) -> DataFrame:
    """Ad-click sessions of every user."""
    return ad_click_sessions(valid_clicks(load_log(spark, folder), ["userid", "adid", "ts_ms"]), pause_minutes)


# Reference SQL (DuckDB) over views named after the tables.
_CLICKS_SQL = r"""
  SELECT f[4] AS userid, f[5] AS adid, f[1]::BIGINT AS ms
  FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, string_split(msg_value, ' ') AS f FROM ad_click_log) r
  WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+') AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> ''
"""

USER_ACTIVITY_PROFILE_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM visit_actions),
a AS (
  SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) FILTER (click_product_id > -1) AS product_clicks,
         count(*) FILTER (order_product_ids <> '') AS orders, count(*) FILTER (pay_product_ids <> '') AS payments,
         max(action_time) AS seen FROM v GROUP BY user_id
), t AS (
  SELECT user_id, click_category_id AS top_category FROM v WHERE click_category_id > -1 GROUP BY user_id, click_category_id
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1
), c AS (SELECT userid, count(*) AS n, make_timestamp(max(ms) * 1000) AS seen FROM ({_CLICKS_SQL}) x GROUP BY userid)
SELECT u.user_id, coalesce(sessions, 0)::BIGINT AS sessions, coalesce(product_clicks, 0)::BIGINT AS product_clicks,
       coalesce(orders, 0)::BIGINT AS orders, coalesce(payments, 0)::BIGINT AS payments, top_category,
       coalesce(c.n, 0)::BIGINT AS ad_clicks, greatest(a.seen::TIMESTAMP, c.seen) AS last_seen,
       u.user_id::VARCHAR IN (SELECT userid FROM banned_users) AS banned
FROM (SELECT DISTINCT user_id FROM site_users) u LEFT JOIN a ON a.user_id = u.user_id
LEFT JOIN t ON t.user_id = u.user_id LEFT JOIN c ON c.userid = u.user_id::VARCHAR
"""

AD_CLICK_SESSIONS_SQL = f"""
WITH p AS (SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY userid ORDER BY ms) > 1800000, true) AS begins
           FROM ({_CLICKS_SQL}) c),
s AS (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY userid ORDER BY ms RANGE UNBOUNDED PRECEDING) AS session FROM p)
SELECT userid, make_timestamp(min(ms) * 1000) AS started_at, make_timestamp(max(ms) * 1000) AS ended_at,
       count(*)::BIGINT AS clicks, count(DISTINCT adid)::BIGINT AS ads FROM s GROUP BY userid, session
"""
