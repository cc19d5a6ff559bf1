"""Reports on the shop's visit log: purchase funnel, activity by area and city, baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.operators.joins import sized_broadcast
from clickforge.plans.hot_products import VISIT_COLUMNS
from clickforge.sources.tables import read_table


def listed_ids(column: str) -> Column:
    """The ids of a comma-separated list as text, without spaces around them and without empty ones."""
    ids = F.transform(F.split(F.coalesce(column, F.lit("")), ","), lambda x: F.btrim(x, F.lit(" ")))
    return F.filter(ids, lambda x: x != "")


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """Per category: the sessions that click it, then order it, and then pay for it.

    A step counts only if it is later than the first of the step before.
    Steps are dealt by session and category, so a busy category is spread over
    its sessions.
    """
    def steps(kind: str, ids: Column) -> Column:
        return F.transform(ids, lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("category_id")))

    clicked = F.when(F.col("click_category_id") > -1, F.array(F.col("click_category_id").cast("string")))
    each = F.concat(steps("click", F.coalesce(clicked, F.array().cast("array<string>"))),
                    steps("order", listed_ids("order_category_ids")), steps("pay", listed_ids("pay_category_ids")))
    one = Window.partitionBy("session_id", "category_id")

    def first(kind: str, after: str | None = None) -> Column:
        counts = F.col("kind") == kind
        if after:
            counts &= F.col("action_time") > F.col(after)
        return F.min(F.when(counts, F.col("action_time"))).over(one)

    return (actions.select("session_id", "action_time", F.inline(each)).distinct()
            .withColumn("clicked", first("click")).withColumn("ordered", first("order", "clicked"))
            .withColumn("paid", first("pay", "ordered")).filter("clicked is not null")
            .select("session_id", "category_id", "clicked", "ordered", "paid").distinct()
            .groupBy("category_id").agg(*(F.count(step).alias(step) for step in ("clicked", "ordered", "paid"))))


def shop_activity_rollup(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Users, sessions, clicks, orders and payments per day, area and city, with subtotals.

    ``level`` is the number of columns that a row is grouped by: 3 for a city,
    2 for an area, 1 for a day, 0 for all.  Exact copies of a row count once.
    The rows of a session are summed up before the subtotals are built.
    """
    per_session = (actions.distinct().groupBy("action_date", "city_id", "user_id", "session_id")
                   .agg(F.count_if(F.col("click_product_id") > -1).alias("clicks"),
                        F.count_if(F.col("order_product_ids") != "").alias("orders"),
                        F.count_if(F.col("pay_product_ids") != "").alias("payments")))
    placed = per_session.join(sized_broadcast(cities.select("city_id", "area")), "city_id", "left")
    return (placed.rollup("action_date", "area", "city_id")
            .agg((3 - F.bit_count(F.grouping_id())).cast("int").alias("level"),
                 F.count_distinct("user_id").alias("users"), F.count_distinct("session_id").alias("sessions"),
                 *(F.sum(name).alias(name) for name in ("clicks", "orders", "payments")))
            .select("level", "action_date", "area", "city_id", "users", "sessions", "clicks", "orders", "payments"))


def products_ordered_together(actions: DataFrame) -> DataFrame:
    """Per pair of products of a common order: the orders of both and of each, and their lift.

    The lift says how many times more often they are ordered together than by
    chance.  Exact copies of a row are one order.  Equal baskets are counted
    before their pairs are built.
    """
    products = F.array_sort(F.array_distinct(listed_ids("order_product_ids")))
    baskets = (actions.filter("order_product_ids != ''").distinct().select(products.alias("products"))
               .filter(F.size("products") > 0).groupBy("products").agg(F.count(F.lit(1)).alias("n")))
    single = baskets.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n"))
    every = baskets.agg(F.sum("n")).first()[0]
    pairs = (baskets.select("n", "products", F.posexplode("products").alias("at", "product_a"))
             .select("n", "product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("orders_both")))
    for side in ("a", "b"):
        pairs = pairs.join(single.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    lift = F.col("orders_both") * F.lit(every).cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


# Jobs over a table folder.

def run_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per category that click, order and pay."""
    return purchase_funnel(read_table(spark, folder, "visit_actions", [
        "session_id", "action_time", "click_category_id", "order_category_ids", "pay_category_ids"]))


def run_shop_activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Shop activity per day, area and city with subtotals."""
    return shop_activity_rollup(read_table(spark, folder, "visit_actions", VISIT_COLUMNS),
                                read_table(spark, folder, "city_info", ["city_id", "area"]))


def run_products_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that share an order."""
    return products_ordered_together(read_table(spark, folder, "visit_actions", VISIT_COLUMNS))


# Reference SQL (DuckDB) over views named after the tables.
PURCHASE_FUNNEL_SQL = """
WITH c AS (SELECT session_id, click_category_id::VARCHAR AS id, min(action_time) AS t FROM visit_actions
           WHERE click_category_id > -1 GROUP BY ALL),
o AS (SELECT session_id, action_time, trim(unnest(string_split(order_category_ids, ',')), ' ') AS id FROM visit_actions),
p AS (SELECT session_id, action_time, trim(unnest(string_split(pay_category_ids, ',')), ' ') AS id FROM visit_actions),
a AS (SELECT c.session_id, c.id, min(o.action_time) AS t FROM c JOIN o ON o.session_id = c.session_id AND o.id = c.id
      AND o.action_time > c.t GROUP BY ALL),
b AS (SELECT DISTINCT a.session_id, a.id FROM a JOIN p ON p.session_id = a.session_id AND p.id = a.id AND p.action_time > a.t)
SELECT c.id AS category_id, count(*)::BIGINT AS clicked, count(a.id)::BIGINT AS ordered, count(b.id)::BIGINT AS paid
FROM c LEFT JOIN a ON a.session_id = c.session_id AND a.id = c.id
LEFT JOIN b ON b.session_id = c.session_id AND b.id = c.id GROUP BY c.id
"""

SHOP_ACTIVITY_ROLLUP_SQL = """
SELECT (3 - bit_count(grouping_id(action_date, area, v.city_id)))::INTEGER AS level, action_date, area, v.city_id,
       count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT session_id)::BIGINT AS sessions,
       count(*) FILTER (click_product_id > -1)::BIGINT AS clicks, count(*) FILTER (order_product_ids <> '')::BIGINT AS orders,
       count(*) FILTER (pay_product_ids <> '')::BIGINT AS payments
FROM (SELECT DISTINCT * FROM visit_actions) v LEFT JOIN city_info c ON c.city_id = v.city_id
GROUP BY ROLLUP (action_date, area, v.city_id) HAVING count(*) > 0
"""

PRODUCTS_ORDERED_TOGETHER_SQL = """
WITH o AS (SELECT row_number() OVER () AS n, order_product_ids AS ids
           FROM (SELECT DISTINCT * FROM visit_actions WHERE order_product_ids <> '') v),
i AS (SELECT DISTINCT n, id FROM (SELECT n, trim(unnest(string_split(ids, ',')), ' ') AS id FROM o) x WHERE id <> ''),
s AS (SELECT id, count(*) AS k FROM i GROUP BY id),
p AS (SELECT a.id AS a, b.id AS b, count(*) AS k FROM i a JOIN i b ON a.n = b.n AND a.id < b.id GROUP BY ALL)
SELECT a AS product_a, b AS product_b, p.k::BIGINT AS orders_both, x.k::BIGINT AS orders_a, y.k::BIGINT AS orders_b,
       p.k * (SELECT count(DISTINCT n) FROM i)::DOUBLE / (x.k::DOUBLE * y.k) AS lift
FROM p JOIN s x ON x.id = a JOIN s y ON y.id = b
"""
