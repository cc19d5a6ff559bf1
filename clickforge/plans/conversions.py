"""What ad clicks lead to: shop payments credited to the ads that their users clicked before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.operators.asof import as_of_join
from clickforge.plans.ad_clicks import load_log, valid_clicks
from clickforge.plans.hot_products import VISIT_COLUMNS
from clickforge.sources.tables import read_table

HOUR = 3_600_000_000


def payment_attribution(clicks: DataFrame, actions: DataFrame, within_hours: float = 24) -> DataFrame:
    """Per clicked ad: its clicks, the payments credited to it, and their distinct users.

    A payment is credited to its user's latest click by event time, if that is
    at most ``within_hours`` old; of clicks at the same time the one on the
    smallest ad id counts.  Payments without such a click are credited to none.
    Exact copies of a row are one payment.  ``clicks`` has userid, adid and
    ts_ms, one row per click.

    Payments are counted per user and moment before the join and per user and
    ad after it, so a user with a large share of either table is spread over
    many tasks and reaches the last count as one row per ad.
    """
    payments = (actions.filter("pay_product_ids != ''").distinct()
                .groupBy(F.col("user_id").cast("string").alias("userid"), F.unix_micros("action_time").alias("at"))
                .agg(F.count(F.lit(1)).alias("payments")))
    history = clicks.select("userid", (F.col("ts_ms") * 1000).alias("at"), "adid")
    credited = (as_of_join(payments, history, "userid", "at", "adid", int(within_hours * HOUR))
                .filter("adid is not null")
                .groupBy("adid", "userid").agg(F.sum("payments").alias("payments"))
                .groupBy("adid").agg(F.sum("payments").alias("payments"), F.count(F.lit(1)).alias("payers")))
    return (clicks.groupBy("adid").agg(F.count(F.lit(1)).alias("clicks")).join(credited, "adid", "left")
            .fillna(0, ["payments", "payers"]))


# Jobs over a table folder.

def run_ad_payment_attribution(spark: SparkSession, folder: str, within_hours: float = 24) -> DataFrame:
    """Clicks, credited payments and paying users per ad."""
    return payment_attribution(valid_clicks(load_log(spark, folder), ["userid", "adid", "ts_ms"]),
                               read_table(spark, folder, "visit_actions", VISIT_COLUMNS), within_hours)


# Reference SQL (DuckDB) over views named after the tables.
AD_PAYMENT_ATTRIBUTION_SQL = r"""
WITH r AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, string_split(msg_value, ' ') AS f FROM ad_click_log
), c AS (
  SELECT f[1]::BIGINT AS ms, f[4] AS userid, f[5] AS adid FROM r
  WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+') AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> ''
), p AS (
  SELECT row_number() OVER () AS id, user_id::VARCHAR AS userid, epoch_us(action_time) AS us
  FROM (SELECT DISTINCT * FROM visit_actions WHERE pay_product_ids <> '') v
), m AS (
  SELECT p.id, p.userid, c.adid, row_number() OVER (PARTITION BY p.id ORDER BY c.ms DESC, c.adid) AS turn
  FROM p JOIN c ON c.userid = p.userid AND c.ms * 1000 <= p.us AND c.ms * 1000 >= p.us - 86400000000
), a AS (
  SELECT adid, count(*) AS payments, count(DISTINCT userid) AS payers FROM m WHERE turn = 1 GROUP BY adid
)
SELECT c.adid, count(*)::BIGINT AS clicks, coalesce(any_value(a.payments), 0)::BIGINT AS payments,
       coalesce(any_value(a.payers), 0)::BIGINT AS payers
FROM c LEFT JOIN a ON a.adid = c.adid GROUP BY c.adid
"""
