"""Join two live streams: ad clicks, and the shop actions that they lead to.

A click lands when its user does something in the shop within a time limit.
Only event times decide, so a click may arrive a day after the visit it led to,
and a watermark that bounds Spark's own stream join would drop it.  Both
streams are therefore kept as narrow rows in folders per event day.  A
micro-batch joins its new clicks with the actions around their days, and its
new actions with the clicks around theirs, and reads no other day.

Every micro-batch writes folders of its own and replaces them when it is
retried, so a restart from the checkpoint neither loses nor doubles a row.
Each adds a few small files per event day it touches: choose a trigger of
minutes rather than seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickforge.functions.adlog import with_click_fields
from clickforge.operators.asof import as_of_join

DAY = 86_400_000_000
MINUTE = 60_000_000

CLICK = ["topic", "kafka_partition", "kafka_offset", "userid", "adid"]
EVENTS = ("topic string, kafka_partition int, kafka_offset long, userid string, adid string, session_id string, "
          "at long, batch_id long, day long, is_click boolean")


def shop_and_ad_events(log: DataFrame, actions: DataFrame) -> DataFrame:
    """Valid clicks of the topic log and shop actions as one stream of narrow rows.

    Rows without a user or a time can't meet and are left out.
    """
    clicks = (with_click_fields(log).where("_valid")
              .select(*CLICK, (F.col("ts_ms") * 1000).alias("at"), F.lit(True).alias("is_click")))
    visits = (actions.where("user_id is not null and action_time is not null")
              .select(F.col("user_id").cast("string").alias("userid"), "session_id",
                      F.unix_micros("action_time").alias("at"), F.lit(False).alias("is_click")))
    return clicks.unionByName(visits, allowMissingColumns=True).withColumn("day", F.expr(f"at div {DAY}"))


def first_actions(clicks: DataFrame, actions: DataFrame, within: int) -> DataFrame:
    """The clicks that land among ``actions``, each with its earliest action as ``landing``.

    On a time axis that runs backwards, the earliest later action is the latest
    earlier one.
    """
    backwards = (-F.col("at")).alias("back")
    # Of several sessions at one time the smallest counts; one without an id comes last.
    landing = F.struct("at", F.col("session_id").isNull().alias("unnamed"), "session_id").alias("landing")
    return as_of_join(clicks.select(*CLICK, "at", backwards), actions.select("userid", backwards, landing),
                      "userid", "back", "landing", within).drop("back").filter("landing is not null")


def start_landings(log: DataFrame, actions: DataFrame, path: str, checkpoint: str, within_minutes: int = 30,
                   trigger: dict | None = None) -> StreamingQuery:
    """Find landed clicks as both streams arrive; ``read_landings`` gives those found so far."""
    within = within_minutes * MINUTE
    reach = -(-within // DAY)

    def land(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        rows.write.mode("overwrite").partitionBy("day", "is_click").parquet(f"{path}/events/batch_id={batch_id}")
        events = spark.read.schema(EVENTS).parquet(f"{path}/events").filter(F.col("batch_id") <= batch_id)
        fresh, known = events.filter(F.col("batch_id") == batch_id), events.filter(F.col("batch_id") < batch_id)
        touched = fresh.select("day", "is_click").distinct().collect()  # at most two rows per event day
        click_days = {r.day + k for r in touched if r.is_click for k in range(reach + 1)}
        action_days = {r.day - k for r in touched if not r.is_click for k in range(reach + 1)}
        found = first_actions(fresh.filter("is_click"),
                              events.filter(~F.col("is_click") & F.col("day").isin(click_days)), within)
        revised = first_actions(known.filter(F.col("is_click") & F.col("day").isin(action_days)),
                                fresh.filter("not is_click"), within)
        found.unionByName(revised).write.mode("overwrite").parquet(f"{path}/landings/batch_id={batch_id}")

    query = (shop_and_ad_events(log, actions).writeStream.foreachBatch(land).option("checkpointLocation", checkpoint))
    return query.trigger(**(trigger or {"processingTime": "5 minutes"})).start()


def read_landings(spark: SparkSession, path: str) -> DataFrame:
    """One row per landed click, with the time and session of its first action.

    A click delivered twice is one row, and an earlier action that arrived later
    replaces the one found before.
    """
    found = spark.read.parquet(f"{path}/landings").groupBy(*CLICK, "at").agg(F.min("landing").alias("landing"))
    return found.select(*CLICK, F.timestamp_micros("at").alias("ts"), F.timestamp_micros("landing.at").alias("landed_at"),
                        "landing.session_id")


# Reference SQL (DuckDB) over views named after the tables.
LANDINGS_SQL = r"""
WITH r AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, string_split(msg_value, ' ') AS f FROM ad_click_log
), c AS (
  SELECT topic, kafka_partition, kafka_offset, f[4] AS userid, f[5] AS adid, f[1]::BIGINT * 1000 AS us FROM r
  WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+') AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> ''
), m AS (
  SELECT c.*, epoch_us(a.action_time) AS landed, a.session_id,
         row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset
                            ORDER BY a.action_time, a.session_id NULLS LAST) AS turn
  FROM c JOIN visit_actions a
    ON a.user_id::VARCHAR = c.userid AND epoch_us(a.action_time) BETWEEN c.us AND c.us + 1800000000
)
SELECT topic, kafka_partition, kafka_offset, userid, adid, make_timestamp(us) AS ts, make_timestamp(landed) AS landed_at,
       session_id
FROM m WHERE turn = 1
"""
