"""Reports on how visitors use the shop site: searches, paths between pages, returning visitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.operators.ranking import top_n_per_group
from clickforge.plans.hot_products import VISIT_COLUMNS
from clickforge.plans.shop import listed_ids
from clickforge.sources.tables import read_table


def search_terms_daily(actions: DataFrame, n: int = 3) -> DataFrame:
    """The terms that most users searched for on each load day; ties can give more than ``n``.

    Case and extra spaces or tabs do not tell terms apart.
    """
    term = F.regexp_replace(F.btrim(F.lower("search_keyword"), F.lit(" \t")), "[ \t]+", " ")
    users = (actions.select("action_date", term.alias("term"), "user_id").where("term != ''").distinct()
             .groupBy("action_date", "term").agg(F.count("user_id").alias("users")))
    return top_n_per_group(users, ["action_date"], [F.col("users").desc()], n)


def page_conversion(actions: DataFrame) -> DataFrame:
    """Per page and next page of a session: jumps, the first page's views and their ratio.

    Exact copies of a row count once.  Rows are dealt by session first, which
    serves both the removal of copies and the order within sessions.
    """
    session = Window.partitionBy("session_id").orderBy("action_time", "page_id")
    steps = (actions.repartition("session_id").distinct()
             .select(F.col("page_id").alias("from_page"), F.lead("page_id").over(session).alias("to_page"))
             .groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("jumps")))
    # A missing next page stands for the end of a session: a view without a jump.
    views = F.sum("jumps").over(Window.partitionBy("from_page"))
    return (steps.withColumn("views", views).where("to_page is not null")
            .withColumn("rate", F.col("jumps") / F.col("views")))


def visitor_retention(actions: DataFrame) -> DataFrame:
    """Per first day of a visitor and number of days later: active visitors, and all with that first day."""
    day = F.floor(F.unix_seconds("action_time") / 86400).cast("int")
    first = F.array_min("days")
    active = (actions.groupBy("user_id").agg(F.collect_set(day).alias("days"))
              .select(first.alias("first"), F.explode(F.transform("days", lambda d: d - first)).alias("days_later"))
              .groupBy("first", "days_later").agg(F.count(F.lit(1)).alias("active_users")))
    everyone = F.max("active_users").over(Window.partitionBy("first"))
    return active.select(F.date_from_unix_date("first").cast("string").alias("first_day"), "days_later",
                         "active_users", everyone.alias("new_users"))


def hot_categories(actions: DataFrame, n: int = 10, sessions: int = 10) -> DataFrame:
    """The ``n`` categories with most clicks, then orders, then payments, each with its busiest sessions.

    Orders and payments count how often the comma-separated lists name a
    category; categories equal in all three counts share a rank.  The rows of
    a session are counted first, so a category with a third of all clicks is
    spread over its sessions, and every task passes on only its own best ones.
    """
    clicked = F.when(F.col("click_category_id") > -1, F.array(F.col("click_category_id").cast("string")))
    named = [("clicks", F.coalesce(clicked, F.array().cast("array<string>"))),
             ("orders", listed_ids("order_category_ids")), ("payments", listed_ids("pay_category_ids"))]

    def of_kind(kind: str, ids: Column) -> Column:
        return F.transform(ids, lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("category_id")))

    each = F.concat(*(of_kind(kind, ids) for kind, ids in named))
    per_session = (actions.select("session_id", F.inline(each)).groupBy("category_id", "session_id")
                   .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind, _ in named)))
    totals = per_session.groupBy("category_id").agg(*(F.sum(kind).alias(kind) for kind, _ in named))
    top = top_n_per_group(totals, [], [F.desc(kind) for kind, _ in named], n)
    busiest = Window.partitionBy("category_id").orderBy(F.desc("clicks"), "session_id")
    place = F.struct(-F.col("clicks"), "session_id", "clicks")
    best = (per_session.filter("clicks > 0").join(top.select("category_id"), "category_id", "left_semi")
            .withColumn("turn", F.row_number().over(busiest)).filter(F.col("turn") <= sessions)
            .groupBy("category_id").agg(F.transform(F.sort_array(F.collect_list(place)),
                                                    lambda x: F.struct(x["session_id"].alias("session_id"),
                                                                       x["clicks"].alias("clicks"))).alias("found")))
    none = F.array().cast("array<struct<session_id: string, clicks: bigint>>")
    return (top.join(best, "category_id", "left")
            .select("category_id", "clicks", "orders", "payments", "rank",
                    F.coalesce("found", none).alias("top_sessions")))


# Jobs over a table folder.

def run_search_terms_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Top three search terms of each load day by number of users."""
    return search_terms_daily(read_table(spark, folder, "visit_actions", ["action_date", "user_id", "search_keyword"]))


def run_page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each page's views that lead directly to each other page."""
    return page_conversion(read_table(spark, folder, "visit_actions", VISIT_COLUMNS))


def run_visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors of each first day who come back on each later day."""
    return visitor_retention(read_table(spark, folder, "visit_actions", ["user_id", "action_time"]))


def run_hot_categories_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten categories by clicks, orders and payments, each with its ten busiest sessions."""
    return hot_categories(read_table(spark, folder, "visit_actions", [
        "session_id", "click_category_id", "order_category_ids", "pay_category_ids"]))


# Reference SQL (DuckDB) over views named after the tables.
HOT_CATEGORIES_REPORT_SQL = """
WITH c AS (
  SELECT click_category_id::VARCHAR AS id, session_id, count(*) AS n FROM visit_actions
  WHERE click_category_id > -1 GROUP BY ALL
), o AS (SELECT trim(unnest(string_split(order_category_ids, ',')), ' ') AS id FROM visit_actions),
   p AS (SELECT trim(unnest(string_split(pay_category_ids, ',')), ' ') AS id FROM visit_actions),
t AS (
  SELECT id, sum(a)::BIGINT AS clicks, sum(b)::BIGINT AS orders, sum(d)::BIGINT AS payments
  FROM (SELECT id, n AS a, 0 AS b, 0 AS d FROM c UNION ALL SELECT id, 0, 1, 0 FROM o UNION ALL SELECT id, 0, 0, 1 FROM p) u
  WHERE id <> '' GROUP BY id
), r AS (SELECT *, rank() OVER (ORDER BY clicks DESC, orders DESC, payments DESC) AS rank FROM t),
s AS (
  SELECT id, list({'session_id': session_id, 'clicks': n::BIGINT} ORDER BY n DESC, session_id) AS top
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY n DESC, session_id) AS turn FROM c) x
  WHERE turn <= 10 GROUP BY id
)
SELECT r.id AS category_id, clicks, orders, payments, rank::INTEGER AS rank, coalesce(top, []) AS top_sessions
FROM r LEFT JOIN s ON s.id = r.id WHERE rank <= 10
"""

SEARCH_TERMS_DAILY_SQL = r"""
SELECT * FROM (
  SELECT action_date, term, count(DISTINCT user_id)::BIGINT AS users,
         (rank() OVER (PARTITION BY action_date ORDER BY count(DISTINCT user_id) DESC))::INTEGER AS rank
  FROM (SELECT action_date, user_id,
               regexp_replace(trim(lower(search_keyword), ' ' || chr(9)), '[ \t]+', ' ', 'g') AS term
        FROM visit_actions) s
  WHERE term <> '' GROUP BY action_date, term) r
WHERE rank <= 3
"""

PAGE_CONVERSION_SQL = """
WITH v AS (SELECT DISTINCT * FROM visit_actions),
     s AS (SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page FROM v),
     n AS (SELECT page_id, count(*) AS views FROM v GROUP BY page_id)
SELECT s.page_id AS from_page, to_page, count(*)::BIGINT AS jumps, views::BIGINT AS views, count(*) / views AS rate
FROM s JOIN n ON n.page_id = s.page_id WHERE to_page IS NOT NULL GROUP BY s.page_id, to_page, views
"""

VISITOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, action_time::DATE AS d FROM visit_actions),
     f AS (SELECT user_id, min(d) AS first FROM a GROUP BY user_id),
     n AS (SELECT first, count(*)::BIGINT AS new_users FROM f GROUP BY first)
SELECT strftime(f.first, '%Y-%m-%d') AS first_day, (d - f.first)::INTEGER AS days_later,
       count(*)::BIGINT AS active_users, new_users
FROM a JOIN f ON f.user_id = a.user_id JOIN n ON n.first = f.first GROUP BY f.first, d, new_users
"""
