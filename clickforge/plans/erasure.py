"""Erase users who asked for it from every stored table that names them.

Tables are rewritten into a new folder without the rows of these users.  The
source folder stays as it is: readers move to the new one when it is complete,
and whoever owns the old one removes it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.compute import with_computed
from clickforge.plans.ad_clicks import AD_DAILY_USER_CLICKS_SQL, daily_user_clicks, valid_clicks
from clickforge.session import work_dir
from clickforge.sources.tables import read_table, table_path


def sender(value: str) -> Column:
    """The user a click record names: the fourth non-empty field, also in a record that is otherwise invalid."""
    return F.get(F.filter(F.split(value, " ", -1), lambda field: field != ""), 3)


#: For each table, where a row names its user; one match is enough.
USER_OF = {
    "ad_click_log": lambda: [F.col("msg_key"), sender("msg_value")],
    "visit_actions": lambda: [F.col("user_id").cast("string")],
    "site_users": lambda: [F.col("user_id").cast("string")],
    "user_ad_count": lambda: [F.col("userid")],
}


def without_users(table: DataFrame, named: list[Column], requests: DataFrame) -> DataFrame:
    """The rows of ``table`` where no ``named`` value is a requested userid.

    Values are compared as exact text.  Rows that name nobody stay, and so do
    repeated rows.
    """
    erased = requests.select(F.col("userid").alias("_erased")).filter("_erased is not null").distinct()
    kept = with_computed(table, **{f"_named{i}": value for i, value in enumerate(named)})
    for i in range(len(named)):
        kept = kept.join(erased, F.col(f"_named{i}") == F.col("_erased"), "left_anti")
    return kept.select(*table.columns)


def erase_users(tables: dict[str, DataFrame], requests: DataFrame, target: str) -> DataFrame:
    """Write ``tables`` below ``target`` without the requested users, and count what went.

    ``tables`` are stored tables by name, of those in ``USER_OF``.  Returns
    table_name, rows_before, rows_erased and rows_after.  Both counts are taken
    from stored files, so a task that ran twice is not counted twice.  A second
    run, over the tables just written, erases nothing.
    """
    counts = []
    for name, before in tables.items():
        path = table_path(target, name)
        without_users(before, USER_OF[name](), requests).write.parquet(path)
        after = before.sparkSession.read.schema(before.schema).parquet(path)
        label, one, none = F.lit(name).alias("table_name"), F.lit(1), F.lit(0)
        # The single row keeps an empty table in the report.
        counts += [before.sparkSession.range(1).select(label, none.alias("before"), none.alias("after")),
                   before.select(label, one.alias("before"), none.alias("after")),
                   after.select(label, none.alias("before"), one.alias("after"))]
    totals = reduce(DataFrame.union, counts).groupBy("table_name").agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"))
    return totals.select("table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_erased"),
                         "rows_after")


def run_user_data_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the banned users from the click log, visit log, accounts and stored click totals; rows per table."""
    tables = {name: read_table(spark, folder, name) for name in ("ad_click_log", "visit_actions", "site_users")}
    totals = work_dir(spark, "user-ad-count")
    daily_user_clicks(valid_clicks(tables["ad_click_log"], ["dt", "userid", "adid"])).write.parquet(totals)
    tables["user_ad_count"] = spark.read.parquet(totals)
    return erase_users(tables, read_table(spark, folder, "banned_users", ["userid"]), work_dir(spark, "erased"))


# Reference SQL (DuckDB) over views named after the tables.
ERASURE_SQL = f"""
WITH t AS (
  SELECT 'ad_click_log' AS table_name, coalesce(msg_key IN (SELECT userid FROM banned_users), false) OR coalesce(
           list_filter(string_split(msg_value, ' '), lambda x: x <> '')[4] IN (SELECT userid FROM banned_users), false) AS gone
  FROM ad_click_log
  UNION ALL SELECT 'visit_actions', coalesce(user_id::VARCHAR IN (SELECT userid FROM banned_users), false) FROM visit_actions
  UNION ALL SELECT 'site_users', coalesce(user_id::VARCHAR IN (SELECT userid FROM banned_users), false) FROM site_users
  UNION ALL SELECT 'user_ad_count', coalesce(userid IN (SELECT userid FROM banned_users), false) FROM ({AD_DAILY_USER_CLICKS_SQL}) c
)
SELECT table_name, count(*)::BIGINT AS rows_before, count(*) FILTER (gone)::BIGINT AS rows_erased,
       count(*) FILTER (NOT gone)::BIGINT AS rows_after
FROM t GROUP BY table_name
"""
