"""Ad-click reports over the click log read from the message topic.

The log holds one row per delivered topic record; a record can be delivered
more than once, so every report first keeps one row per (topic, partition,
offset), then parses the text value into a typed click and sets invalid
records aside.

Scale notes: one user sends a large share of all clicks, mostly on one ad.
Every count below is a ``groupBy().count()`` whose partial aggregate runs
before the shuffle, so the hot key reaches the reducers as one partial count
per task.  The per-ad minute list is bounded by the number of minutes in the
log, not by the number of clicks.  The blacklist is not forced into a
broadcast, since it grows with the data; AQE picks the join by measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.adlog import (arrival_day, event_day, event_minute, minute_label,
                                        with_click_fields, with_rejection_reason)
from clickforge.operators.joins import lookup_with_default
from clickforge.operators.ranking import top_n_per_group
from clickforge.operators.records import TOPIC_RECORD_KEY, distinct_records
from clickforge.sources.tables import read_table

# Clicks of one user on one ad within one day above this count earn a ban.
DEFAULT_THRESHOLD = 30

PARSED_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "ts", "area", "city",
                  "userid", "adid"]
LOG_COLUMNS = ["msg_key", "msg_value", "topic", "kafka_partition", "kafka_offset", "kafka_ts"]


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_click_log", LOG_COLUMNS)


# Every column a valid click can carry: the raw record and its parsed fields.
CLICK_COLUMNS = LOG_COLUMNS + ["ts_ms", "ts", "dt", "area", "city", "userid", "adid"]


def valid_clicks(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct valid clicks with the listed columns (default ``CLICK_COLUMNS``).

    Records are parsed and invalid ones dropped before the de-duplication,
    which then runs over the record position and the listed columns only.
    Repeated deliveries are identical copies and parse alike, so this keeps
    one row per record as de-duplicating the raw rows would, while the
    shuffle over the largest table carries only valid records and only the
    columns a report needs; Catalyst prunes the rest from the scan.
    """
    cols = list(columns) if columns is not None else CLICK_COLUMNS
    good = (with_click_fields(log).where(F.col("_valid"))
            .withColumn("dt", event_day(F.col("ts_ms"))))
    keep = TOPIC_RECORD_KEY + [c for c in cols if c not in TOPIC_RECORD_KEY]
    return distinct_records(good.select(*keep)).select(*cols)


def rejected_records(log: DataFrame) -> DataFrame:
    """Distinct rejected records: raw value, position, arrival time and the reason."""
    rejected = (with_rejection_reason(log.select(*LOG_COLUMNS))
                .where(F.col("reason").isNotNull()))
    return distinct_records(rejected)


def parse_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct valid clicks, distinct rejected records) of a raw click log.

    Each side is de-duplicated on its own after the split, so no shuffle
    carries both, and neither carries the other's rows.
    """
    return valid_clicks(log), rejected_records(log)


def parsed_clicks(log: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Typed clicks; invalid records go to ``quarantine_path`` when given."""
    if quarantine_path:
        rejected_records(log).write.mode("overwrite").parquet(quarantine_path)
    return valid_clicks(log, PARSED_COLUMNS)


def not_blacklisted(clicks: DataFrame, banned: DataFrame) -> DataFrame:
    """Clicks whose user is not on the blacklist (exact text match)."""
    return clicks.join(banned.select("userid"), "userid", "left_anti")


def daily_user_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (event day, user, ad)."""
    return clicks.groupBy("dt", "userid", "adid").agg(F.count(F.lit(1)).alias("clicks"))


def daily_area_city_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (event day, area, city, ad)."""
    return clicks.groupBy("dt", "area", "city", "adid").agg(F.count(F.lit(1)).alias("clicks"))


def minute_series(clicks: DataFrame) -> DataFrame:
    """Per ad, the list of (HH:mm, clicks) for each minute with clicks, in time order.

    Counting per (ad, minute) comes first, so the list holds one element per
    minute however many clicks the ad has.
    """
    per_minute = (clicks
                  .withColumn("_minute", event_minute(F.col("ts_ms")))
                  .groupBy("adid", "_minute").agg(F.count(F.lit(1)).alias("clicks")))
    return minute_lists(per_minute)


def minute_lists(per_minute: DataFrame, keys: tuple[str, ...] = ("adid",)) -> DataFrame:
    """Per ad, sort the (minute, clicks) rows by minute and label them ``HH:mm``."""
    lists = per_minute.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_minute").alias("m"),
                                             F.col("clicks").alias("c")))).alias("_l"))
    return lists.select(
        *keys,
        F.transform("_l", lambda e: F.struct(minute_label(e["m"]).alias("hm"),
                                             e["c"].alias("clicks"))).alias("minutes"))


def quarantine_summary(log: DataFrame) -> DataFrame:
    """Rejected records per (arrival day, reason), each delivered record counted once.

    The reason depends on the record's text alone and repeated deliveries are
    identical copies, so rejected rows are picked out before de-duplication:
    only they (a small share of the log) are shuffled, on their position.
    """
    rejected = (with_rejection_reason(log.select(*LOG_COLUMNS))
                .where(F.col("reason").isNotNull())
                .select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "reason"))
    return (distinct_records(rejected)
            .groupBy(arrival_day(F.col("kafka_ts")).alias("arrival_dt"), "reason")
            .agg(F.count(F.lit(1)).alias("records")))


# Arrival-delay bands (arrival time minus event time) with their upper bounds in
# seconds, in order; a negative delay is "early", past the last bound "over_30h".
DELAY_BANDS = [("under_1m", 60), ("1m_5m", 300), ("5m_1h", 3_600), ("1h_6h", 21_600),
               ("6h_30h", 108_000)]


def arrival_delay_bands(clicks: DataFrame, bands: list[tuple[str, int]] = DELAY_BANDS) -> DataFrame:
    """Valid clicks per (event day, arrival-delay band), to size late-data handling.

    ``clicks`` carry ``dt``, ``ts_ms`` and ``kafka_ts``.  The delay is the
    arrival time minus the event time, in microseconds, so sub-millisecond
    arrival times are kept.
    """
    delay_us = F.unix_micros(F.col("kafka_ts")) - F.col("ts_ms") * F.lit(1000)
    band = F.when(delay_us < 0, F.lit("early"))
    for label, upper_s in bands:
        band = band.when(delay_us < F.lit(upper_s * 1_000_000), F.lit(label))
    band = band.otherwise(F.lit("over_30h"))
    return (clicks.groupBy("dt", band.alias("delay_band"))
            .agg(F.count(F.lit(1)).alias("clicks")))


def users_over_threshold(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Users with more than ``threshold`` clicks on one ad within one event day."""
    counts = daily_user_clicks(clicks)
    return counts.where(F.col("clicks") > F.lit(threshold)).select("userid").distinct()


def area_top_ads_daily(clicks: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` ads per (event day, area) by clicks; ties share a rank."""
    counts = clicks.groupBy("dt", "area", "adid").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = top_n_per_group(counts, ["dt", "area"], [F.col("clicks").desc()], n)
    return ranked.select("dt", "area", "adid", "clicks", "rank")


def user_clicks_with_age(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Clicks per user with the account's stated age; 0 when no account matches.

    Export rows repeated for one account are copies, so one row per account
    stands for them.  The account table is joined by broadcast only when its
    row count allows, otherwise by a shuffled join.
    """
    per_user = clicks.groupBy("userid").agg(F.count(F.lit(1)).alias("clicks"))
    accounts = (users.select("user_id", "age").dropDuplicates(["user_id"])
                .select(F.col("user_id").cast("string").alias("userid"), "age"))
    return lookup_with_default(per_user, accounts, "userid", "age", 0).select(
        "userid", "clicks", F.col("age").cast("bigint").alias("age"))


def click_log_row_count(log: DataFrame) -> DataFrame:
    """Number of raw records, repeated deliveries and invalid values included."""
    return log.agg(F.count(F.lit(1)).alias("records"))


def clicks_per_msg_key(log: DataFrame) -> DataFrame:
    """Raw records per producer key; null keys form one group."""
    return log.groupBy("msg_key").agg(F.count(F.lit(1)).alias("records"))


def publish_frame(clicks: DataFrame, topic: str) -> DataFrame:
    """The (key, value, topic) frame of valid clicks for a topic writer.

    The key is the user; the value is the click re-rendered from its five
    fields, so any extra trailing fields of the source record are dropped.
    """
    value = F.array_join(F.slice(F.split(F.col("msg_value"), " ", -1), 1, 5), " ")
    return clicks.select(F.col("userid").alias("key"), value.alias("value"),
                         F.lit(topic).alias("topic"))


def routed_frame(records: DataFrame, topic: str, marker: str,
                 requested_col: str = "requested_partition",
                 value_col: str = "msg_value") -> DataFrame:
    """Raw values with a target partition for a topic writer.

    A record that names its partition keeps it; otherwise it goes to
    partition 0 when its value contains ``marker`` (case-sensitive) and to 1
    when it does not.
    """
    by_marker = F.when(F.coalesce(F.col(value_col).contains(marker), F.lit(False)), 0).otherwise(1)
    return records.select(
        F.col(value_col).alias("value"),
        F.coalesce(F.col(requested_col).cast("int"), by_marker).cast("int").alias("partition"),
        F.lit(topic).alias("topic"))


# Reference SQL (DuckDB) over views named after the tables.
VALID_CLICKS_SQL = r"""
  SELECT kafka_partition, kafka_offset, kafka_ts,
         make_timestamp(f[1]::BIGINT * 1000) AS ts,
         f[2] AS area, f[3] AS city, f[4] AS userid, f[5] AS adid,
         f[1]::BIGINT AS ts_ms, f,
         strftime(make_timestamp(f[1]::BIGINT * 1000), '%Y-%m-%d') AS dt
  FROM (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset)
           kafka_partition, kafka_offset, kafka_ts, string_split(msg_value, ' ') AS f
    FROM ad_click_log
  ) r
  WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+')
    AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> ''
"""

AD_LOG_PARSE_SQL = f"""
SELECT kafka_partition, kafka_offset, kafka_ts, ts, area, city, userid, adid
FROM ({VALID_CLICKS_SQL}) c
"""

AD_CLICKS_NOT_BLACKLISTED_SQL = f"""
SELECT kafka_partition, kafka_offset, ts, area, city, userid, adid
FROM ({VALID_CLICKS_SQL}) c
WHERE userid NOT IN (SELECT userid FROM banned_users)
"""

AD_DAILY_USER_CLICKS_SQL = f"""
SELECT dt, userid, adid, count(*)::BIGINT AS clicks FROM ({VALID_CLICKS_SQL}) c GROUP BY ALL
"""

AD_DAILY_AREA_CITY_CLICKS_SQL = f"""
SELECT dt, area, city, adid, count(*)::BIGINT AS clicks FROM ({VALID_CLICKS_SQL}) c GROUP BY ALL
"""

AD_USERS_OVER_THRESHOLD_SQL = f"""
SELECT DISTINCT userid FROM ({AD_DAILY_USER_CLICKS_SQL}) t WHERE clicks > 30
"""

AD_AREA_TOP_ADS_DAILY_SQL = f"""
SELECT * FROM (
  SELECT dt, area, adid, clicks,
         (rank() OVER (PARTITION BY dt, area ORDER BY clicks DESC))::INTEGER AS rank
  FROM (SELECT dt, area, adid, count(*)::BIGINT AS clicks
        FROM ({VALID_CLICKS_SQL}) c GROUP BY ALL) t
) r WHERE rank <= 3
"""

AD_USER_CLICKS_WITH_AGE_SQL = f"""
SELECT c.userid, c.clicks,
       CASE WHEN u.user_id IS NULL THEN 0 ELSE u.age END::BIGINT AS age
FROM (SELECT userid, count(*)::BIGINT AS clicks FROM ({VALID_CLICKS_SQL}) v GROUP BY ALL) c
LEFT JOIN (SELECT DISTINCT user_id, age FROM site_users) u
  ON CAST(u.user_id AS VARCHAR) = c.userid
"""

AD_MINUTE_SERIES_SQL = f"""
SELECT adid, list({{'hm': strftime(make_timestamp(minute * 1000), '%H:%M'),
                   'clicks': clicks::BIGINT}} ORDER BY minute) AS minutes
FROM (SELECT adid, (ts_ms // 60000) * 60000 AS minute, count(*) AS clicks
      FROM ({VALID_CLICKS_SQL}) c GROUP BY ALL) m
GROUP BY adid
"""

CLICK_LOG_ROW_COUNT_SQL ="SELECT count(*)::BIGINT AS records FROM ad_click_log"

CLICKS_PER_MSG_KEY_SQL = """
SELECT msg_key, count(*)::BIGINT AS records FROM ad_click_log GROUP BY msg_key
"""

AD_QUARANTINE_SUMMARY_SQL = r"""
SELECT strftime(kafka_ts, '%Y-%m-%d') AS arrival_dt, reason, count(*)::BIGINT AS records
FROM (
  SELECT kafka_ts,
         CASE WHEN msg_value IS NULL OR trim(msg_value, ' ') = '' THEN 'empty'
              WHEN len(f) < 5 THEN 'too_few_fields'
              WHEN NOT regexp_full_match(f[1], '[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL
                THEN 'bad_time'
              WHEN f[2] = '' OR f[3] = '' OR f[4] = '' OR f[5] = '' THEN 'empty_field'
         END AS reason
  FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset)
               kafka_ts, msg_value, string_split(msg_value, ' ') AS f
        FROM ad_click_log) r
) x
WHERE reason IS NOT NULL
GROUP BY ALL
"""

AD_ARRIVAL_DELAY_BANDS_SQL = f"""
SELECT dt, CASE WHEN d < 0 THEN 'early'
                WHEN d < 60000000 THEN 'under_1m'
                WHEN d < 300000000 THEN '1m_5m'
                WHEN d < 3600000000 THEN '5m_1h'
                WHEN d < 21600000000 THEN '1h_6h'
                WHEN d < 108000000000 THEN '6h_30h'
                ELSE 'over_30h' END AS delay_band,
       count(*)::BIGINT AS clicks
FROM (SELECT dt, epoch_us(kafka_ts) - ts_ms * 1000 AS d FROM ({VALID_CLICKS_SQL}) c) x
GROUP BY ALL
"""

AD_CLICKS_PUBLISH_SQL = f"""
SELECT userid AS key, array_to_string(f[1:5], ' ') AS value,
       'ad_clean' AS topic
FROM ({VALID_CLICKS_SQL}) c
"""


# Jobs over a table folder: each reads the tables it needs and returns the result.

def _clicks(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return valid_clicks(load_log(spark, folder), columns)


def run_ad_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clicks; invalid records are written to a quarantine folder."""
    from clickforge.session import work_dir

    return parsed_clicks(load_log(spark, folder),
                         quarantine_path=work_dir(spark, "ad_log_quarantine"))


def run_ad_clicks_not_blacklisted(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks of users not on the current ad blacklist."""
    banned = read_table(spark, folder, "banned_users", ["userid"])
    columns = ["kafka_partition", "kafka_offset", "ts", "area", "city", "userid", "adid"]
    return not_blacklisted(_clicks(spark, folder, columns), banned).select(*columns)


def run_ad_daily_user_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per event day, user and ad over the whole click log."""
    return daily_user_clicks(_clicks(spark, folder, ["dt", "userid", "adid"]))


def run_ad_daily_area_city_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per event day, area, city and ad over the whole click log."""
    return daily_area_city_clicks(
        _clicks(spark, folder, ["dt", "area", "city", "adid"]))


def run_ad_minute_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad, the clicks of each event minute as a time-ordered list."""
    return minute_series(_clicks(spark, folder, ["adid", "ts_ms"]))


def run_ad_users_over_threshold(spark: SparkSession, folder: str,
                                threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Users with more than the threshold of clicks on one ad within one event day."""
    return users_over_threshold(_clicks(spark, folder, ["dt", "userid", "adid"]), threshold)


def run_ad_area_top_ads_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Top three ads per event day and sales area by clicks, ties sharing a rank."""
    return area_top_ads_daily(_clicks(spark, folder, ["dt", "area", "adid"]), 3)


def run_ad_user_clicks_with_age(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user with the account's stated age, 0 when no account matches."""
    users = read_table(spark, folder, "site_users", ["user_id", "age"])
    return user_clicks_with_age(_clicks(spark, folder, ["userid"]), users)


def run_click_log_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raw records in the click log, repeated deliveries included."""
    return click_log_row_count(read_table(spark, folder, "ad_click_log", ["kafka_offset"]))


def run_ad_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected click records per arrival day and reason, to watch producer quality."""
    return quarantine_summary(load_log(spark, folder))


def run_ad_arrival_delay_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks per event day and arrival-delay band, to size the stream's late-data handling."""
    return arrival_delay_bands(_clicks(spark, folder, ["dt", "ts_ms", "kafka_ts"]))


def run_ad_ban_audit(spark: SparkSession, folder: str,
                     threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Why each user the click rule bans is banned: the day, ad and batch that crossed."""
    from clickforge.streaming.ad_pipeline import ban_audit, with_arrival_batch

    listed = read_table(spark, folder, "banned_users", ["userid"])
    clicks = _clicks(spark, folder, ["kafka_ts", "dt", "userid", "adid"])
    return ban_audit(with_arrival_batch(clicks), listed, threshold)


def run_clicks_per_msg_key(spark: SparkSession, folder: str) -> DataFrame:
    """Raw click records per producer key (null keys form one group)."""
    return clicks_per_msg_key(read_table(spark, folder, "ad_click_log", ["msg_key"]))


def run_ad_clicks_publish(spark: SparkSession, folder: str, topic: str = "ad_clean") -> DataFrame:
    """The (key, value, topic) frame of valid clicks, keyed by user, for a topic writer."""
    return publish_frame(_clicks(spark, folder, ["userid", "msg_value"]), topic)


def run_ad_clicks_typed_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed clicks saved with their types and loaded again."""
    from clickforge.session import work_dir
    from clickforge.sinks.snapshot import save_snapshot
    from clickforge.sources.files import read_snapshot

    path = work_dir(spark, "ad_clicks_snapshot")
    clicks = parsed_clicks(load_log(spark, folder))
    save_snapshot(clicks, path)
    return read_snapshot(spark, path, clicks.schema)


def run_ad_blacklist_insert(spark: SparkSession, folder: str,
                            threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Insert offending users into a stored blacklist table, twice; the second changes nothing."""
    from clickforge.session import work_dir
    from clickforge.sinks.tables import insert_if_absent

    banned = read_table(spark, folder, "banned_users", ["userid", "banned_at", "reason"])
    table = work_dir(spark, "ad_blacklist")
    banned.write.mode("overwrite").parquet(table)
    candidates = users_over_threshold(_clicks(spark, folder, ["dt", "userid", "adid"]), threshold)
    new_rows = candidates.select(
        "userid", F.current_timestamp().alias("banned_at"),
        F.lit("click_threshold").alias("reason"))
    insert_if_absent(spark, table, new_rows, ["userid"])
    insert_if_absent(spark, table, new_rows, ["userid"])
    stored = spark.read.parquet(table)
    listed = banned.select("userid", F.lit(False).alias("_listed_before"))
    return (stored.join(listed, "userid", "left")
            .select("userid", "banned_at", "reason",
                    F.col("_listed_before").isNull().alias("is_new")))


def run_ad_totals_upsert_add(spark: SparkSession, folder: str,
                             split_at: str = "2026-03-09T00:00:00Z") -> DataFrame:
    """Stored per-day user/ad totals up to ``split_at``, merged with the later records.

    The stored state and the delta are both counted from the log, split on
    arrival time, in one pass: the counts of both parts are written once to
    the shared work folder (which also ends their lineage) and each part is
    applied from there.  The delta is merged under a batch id, then merged
    again under the same id to show that a repeated batch adds nothing.
    """
    from clickforge.session import work_dir
    from clickforge.sinks.tables import AdditiveTable

    from datetime import datetime

    clicks = _clicks(spark, folder, ["kafka_ts", "dt", "userid", "adid"])
    cut_micros = int(datetime.fromisoformat(split_at.replace("Z", "+00:00")).timestamp() * 1_000_000)
    keys = ["dt", "userid", "adid"]
    staged = work_dir(spark, "ad_user_counts")
    (clicks.withColumn("part", (F.unix_micros("kafka_ts") >= F.lit(cut_micros)).cast("int"))
     .groupBy("part", *keys).agg(F.count(F.lit(1)).alias("clicks"))
     .write.partitionBy("part").parquet(staged))
    counts = spark.read.schema("dt string, userid string, adid string, clicks bigint, part int").parquet(staged)
    table = AdditiveTable(spark, work_dir(spark, "ad_user_totals"), keys, ["clicks"])
    table.apply(counts.where(F.col("part") == 0).drop("part"), batch_id=0)
    delta = counts.where(F.col("part") == 1).drop("part")
    table.apply(delta, batch_id=1)
    table.apply(delta, batch_id=1)
    return table.read().select("dt", "userid", "adid", "clicks")


def run_ad_totals_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Store click totals in one batch per arrival day, compact them, and compare the stored rows.

    Returns per event day the stored rows before and after, and the clicks,
    which stay the same.
    """
    from clickforge.session import work_dir
    from clickforge.sinks.tables import AdditiveTable

    keys = ["dt", "userid", "adid"]
    staged = work_dir(spark, "ad_arrival_day_counts")
    arrival = F.floor(F.unix_seconds("kafka_ts") / 86400).cast("int")
    (_clicks(spark, folder, ["kafka_ts", *keys]).groupBy(arrival.alias("day"), *keys)
     .agg(F.count(F.lit(1)).alias("clicks")).write.partitionBy("day").parquet(staged))
    counts = spark.read.schema("dt string, userid string, adid string, clicks bigint, day int").parquet(staged)
    table = AdditiveTable(spark, work_dir(spark, "ad_user_totals"), keys, ["clicks"])
    days = [r.day for r in counts.select("day").distinct().orderBy("day").collect()]
    for day in days or [0]:
        table.apply(counts.where(F.col("day") == day).drop("day"), batch_id=day)
    before = table.stored().groupBy("dt").agg(F.count(F.lit(1)).alias("rows_before"))
    table.compact()
    after = table.stored().groupBy("dt").agg(F.count(F.lit(1)).alias("rows_after"),
                                             F.sum("clicks").cast("bigint").alias("clicks"))
    return before.join(after, "dt").select("dt", "rows_before", "rows_after", "clicks")


AD_TOTALS_COMPACT_SQL = f"""
SELECT dt, sum(n)::BIGINT AS rows_before, count(*)::BIGINT AS rows_after, sum(clicks)::BIGINT AS clicks
FROM (SELECT dt, userid, adid, count(DISTINCT kafka_ts::DATE) AS n, count(*) AS clicks
      FROM ({VALID_CLICKS_SQL}) c GROUP BY dt, userid, adid) k
GROUP BY dt
"""
