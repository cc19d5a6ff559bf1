"""Hot products per sales area, from the shop's visit log.

The job keeps the visit rows that are real product clicks, joins them to the
product and city dimensions, counts clicks per (area, product name), ranks the
products within each area and describes each product by the click shares of
its two leading cities.

Plan shape: the click filter and the two needed columns reach the Parquet scan;
both dimensions are small, fixed-size tables and are joined by broadcast after
a row-count check; clicks are counted per (area, product, city) with a
map-side partial aggregate, so a product that draws a tenth of all clicks
collapses to a handful of rows before the shuffle.  The remark and the rank
then work on the aggregated rows only, whose number is bounded by the
dimensions, not by the click volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.remark import OTHER_LABEL, with_city_remark
from clickforge.operators.joins import sized_broadcast
from clickforge.operators.ranking import beyond_top_n, rank_within, top_n_per_group
from clickforge.sources.tables import read_table

VISIT_COLUMNS = ["action_date", "user_id", "session_id", "page_id", "action_time",
                 "search_keyword", "click_category_id", "click_product_id",
                 "order_category_ids", "order_product_ids", "pay_category_ids",
                 "pay_product_ids", "city_id"]


def load_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The visit log and the product and city dimensions from a table folder."""
    return (read_table(spark, folder, "visit_actions"),
            read_table(spark, folder, "product_info", ["product_id", "product_name"]),
            read_table(spark, folder, "city_info", ["city_id", "city_name", "area"]))


def valid_clicks(actions: DataFrame) -> DataFrame:
    """Visit rows that are product clicks: ``click_product_id > -1``.

    Id 0 is a click; -1 (not a click), other negatives and null are not.
    """
    return actions.where(F.col("click_product_id") > F.lit(-1))


def click_star_join(actions: DataFrame, products: DataFrame, cities: DataFrame,
                    columns: list[str] | None = None) -> DataFrame:
    """Each click joined to its product name and to its city and area.

    Inner joins: clicks without a product or city match drop, and a product id
    listed n times yields n rows.
    """
    clicks = valid_clicks(actions)
    if columns is not None:
        clicks = clicks.select(*columns)
    products = sized_broadcast(products.select("product_id", "product_name"))
    cities = sized_broadcast(cities.select("city_id", "city_name", "area"))
    return (clicks
            .join(products, clicks["click_product_id"] == products["product_id"], "inner")
            .drop(products["product_id"])
            .join(cities, "city_id", "inner"))


def city_clicks(actions: DataFrame, products: DataFrame, cities: DataFrame,
                extra_keys: list[str] | None = None) -> DataFrame:
    """Clicks per (extra keys, area, product_name, city_name)."""
    keys = list(extra_keys or [])
    joined = click_star_join(actions, products, cities,
                             columns=keys + ["click_product_id", "city_id"])
    return joined.groupBy(*keys, "area", "product_name", "city_name").agg(
        F.count(F.lit(1)).alias("cnt"))


def area_product_clicks(actions: DataFrame, products: DataFrame, cities: DataFrame,
                        extra_keys: list[str] | None = None) -> DataFrame:
    """Clicks per (area, product_name); ids that share a name merge."""
    keys = list(extra_keys or [])
    joined = click_star_join(actions, products, cities,
                             columns=keys + ["click_product_id", "city_id"])
    return joined.groupBy(*keys, "area", "product_name").agg(
        F.count(F.lit(1)).alias("click_cnt"))


def product_city_remarks(actions: DataFrame, products: DataFrame, cities: DataFrame,
                         extra_keys: list[str] | None = None,
                         other_label: str = OTHER_LABEL) -> DataFrame:
    """Per (area, product_name): total clicks and the city-share remark."""
    keys = list(extra_keys or [])
    per_city = city_clicks(actions, products, cities, keys)
    grouped = per_city.groupBy(*keys, "area", "product_name").agg(
        F.sum("cnt").alias("total"),
        F.collect_list(F.struct(F.col("city_name").alias("city"), F.col("cnt"))).alias("_cities"))
    return with_city_remark(grouped, "_cities", "total",
                            other_label=other_label).drop("_cities")


def _ranked_report(actions, products, cities, keys, other_label):
    remarks = product_city_remarks(actions, products, cities, keys, other_label)
    return remarks.withColumnRenamed("total", "click_cnt")


def hot_products_report(actions: DataFrame, products: DataFrame, cities: DataFrame,
                        n: int = 3, other_label: str = OTHER_LABEL) -> DataFrame:
    """Top ``n`` products per area by clicks, each with its city remark."""
    report = _ranked_report(actions, products, cities, [], other_label)
    ranked = top_n_per_group(report, ["area"], [F.col("click_cnt").desc()], n)
    return ranked.select("area", "product_name", "click_cnt", "city_remark", "rank")


def hot_products_top(actions: DataFrame, products: DataFrame, cities: DataFrame,
                     n: int = 3) -> DataFrame:
    """Top ``n`` products per area by clicks, without the remark."""
    counts = area_product_clicks(actions, products, cities)
    ranked = top_n_per_group(counts, ["area"], [F.col("click_cnt").desc()], n)
    return ranked.select("area", "product_name", "click_cnt", "rank")


def hot_products_beyond_top(actions: DataFrame, products: DataFrame, cities: DataFrame,
                            n: int = 3, other_label: str = OTHER_LABEL) -> DataFrame:
    """Products ranked below ``n`` in their area, with remark, worst rank first."""
    report = _ranked_report(actions, products, cities, [], other_label)
    ranked = beyond_top_n(report, ["area"], [F.col("click_cnt").desc()], n)
    return ranked.select("area", "product_name", "click_cnt", "city_remark", "rank")


def area_product_click_rank(actions: DataFrame, products: DataFrame,
                            cities: DataFrame) -> DataFrame:
    """Every (area, product_name) with its clicks and its rank within the area."""
    counts = area_product_clicks(actions, products, cities)
    return rank_within(counts, ["area"], [F.col("click_cnt").desc()]).select(
        "area", "product_name", "click_cnt", "rank")


def hot_products_daily(actions: DataFrame, products: DataFrame, cities: DataFrame,
                       n: int = 3, other_label: str = OTHER_LABEL) -> DataFrame:
    """The hot-products report computed separately for each load day."""
    report = _ranked_report(actions, products, cities, ["action_date"], other_label)
    ranked = top_n_per_group(report, ["action_date", "area"], [F.col("click_cnt").desc()], n)
    return ranked.select("action_date", "area", "product_name", "click_cnt", "city_remark", "rank")


# The report as Spark SQL over temporary views: the same steps as the DataFrame
# form (filter, star join, counts per city, remark from array functions, rank).
# Placeholders: {hint}, the view names, {other} and {n}.
HOT_PRODUCTS_SPARK_SQL = """
WITH clicks AS (
  SELECT {hint} c.area, p.product_name, c.city_name
  FROM {actions} a
  JOIN {products} p ON p.product_id = a.click_product_id
  JOIN {cities} c ON c.city_id = a.city_id
  WHERE a.click_product_id > -1
),
per_city AS (
  SELECT area, product_name, city_name, count(*) AS cnt
  FROM clicks GROUP BY area, product_name, city_name
),
per_product AS (
  SELECT area, product_name, sum(cnt) AS click_cnt, count(*) AS n_cities,
         slice(array_sort(collect_list(named_struct('neg_cnt', -cnt, 'city', city_name))), 1, 2)
           AS leading
  FROM per_city GROUP BY area, product_name
),
shares AS (
  SELECT area, product_name, click_cnt, n_cities,
         transform(leading, t -> named_struct(
           'city', t.city, 'share', (-t.neg_cnt * 100) div click_cnt)) AS shown
  FROM per_product
),
remarked AS (
  SELECT area, product_name, click_cnt,
         array_join(
           CASE WHEN n_cities > 2
                THEN concat(transform(shown, s -> concat(s.city, ' ', CAST(s.share AS STRING), '%')),
                            array(concat('{other}', ' ',
                                         CAST(100 - aggregate(shown, 0L, (acc, s) -> acc + s.share)
                                              AS STRING), '%')))
                ELSE transform(shown, s -> concat(s.city, ' ', CAST(s.share AS STRING), '%'))
           END, ', ') AS city_remark
  FROM shares
)
SELECT area, product_name, click_cnt, city_remark, rank
FROM (SELECT *, rank() OVER (PARTITION BY area ORDER BY click_cnt DESC) AS rank FROM remarked) r
WHERE rank <= {n}
"""


def hot_products_report_sql(spark: SparkSession, actions: DataFrame, products: DataFrame,
                            cities: DataFrame, n: int = 3,
                            other_label: str = OTHER_LABEL) -> DataFrame:
    """The hot-products report written in Spark SQL over temporary views.

    Catalyst plans it like the DataFrame form.  The dimensions get a broadcast
    hint only after the same size check; the views are dropped once the query
    is analysed, so concurrent calls do not see each other's inputs.
    """
    import uuid

    from clickforge.operators.joins import fits_broadcast

    suffix = uuid.uuid4().hex[:8]
    views = {"actions": f"visits_{suffix}", "products": f"products_{suffix}",
             "cities": f"cities_{suffix}"}
    products = products.select("product_id", "product_name")
    cities = cities.select("city_id", "city_name", "area")
    small = [alias for alias, dim in (("p", products), ("c", cities)) if fits_broadcast(dim)]
    hint = f"/*+ BROADCAST({', '.join(small)}) */" if small else ""
    actions.createOrReplaceTempView(views["actions"])
    products.createOrReplaceTempView(views["products"])
    cities.createOrReplaceTempView(views["cities"])
    try:
        return spark.sql(HOT_PRODUCTS_SPARK_SQL.format(
            hint=hint, other=other_label.replace("'", "''"), n=int(n), **views))
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def register_inputs(spark: SparkSession, folder: str, database: str,
                    location: str | None = None) -> None:
    """Expose the three input tables of a table folder in the catalog database."""
    from clickforge.sources.catalog import register_parquet
    from clickforge.sources.tables import table_path

    for name in ("visit_actions", "product_info", "city_info"):
        register_parquet(spark, database, name, table_path(folder, name), location)


def hot_products_from_catalog(spark: SparkSession, database: str, report_table: str,
                              n: int = 3) -> DataFrame:
    """Read the inputs from the catalog by name, write the report as a table.

    Returns the stored report table.
    """
    actions = spark.table(f"`{database}`.visit_actions")
    products = spark.table(f"`{database}`.product_info").select("product_id", "product_name")
    cities = spark.table(f"`{database}`.city_info").select("city_id", "city_name", "area")
    report = hot_products_report(actions, products, cities, n)
    report.write.mode("overwrite").saveAsTable(f"`{database}`.`{report_table}`")
    return spark.table(f"`{database}`.`{report_table}`")


# Reference SQL (DuckDB) over views named after the tables.
CLICK_JOIN_SQL = """
  SELECT a.*, p.product_name, c.city_name, c.area
  FROM visit_actions a
  JOIN product_info p ON p.product_id = a.click_product_id
  JOIN city_info c ON c.city_id = a.city_id
  WHERE a.click_product_id > -1
"""

AREA_PRODUCT_CLICKS_SQL = f"""
SELECT area, product_name, count(*)::BIGINT AS click_cnt
FROM ({CLICK_JOIN_SQL}) j
GROUP BY area, product_name
"""

AREA_PRODUCT_CLICK_RANK_SQL = f"""
SELECT area, product_name, click_cnt,
       (rank() OVER (PARTITION BY area ORDER BY click_cnt DESC))::INTEGER AS rank
FROM ({AREA_PRODUCT_CLICKS_SQL}) t
"""

HOT_PRODUCTS_TOP3_SQL = f"""
SELECT * FROM ({AREA_PRODUCT_CLICK_RANK_SQL}) r WHERE rank <= 3
"""

_REMARK_SQL = """
WITH j AS ({join}),
per_city AS (
  SELECT {keys} area, product_name, city_name, count(*) AS cnt
  FROM j GROUP BY ALL
),
ordered AS (
  SELECT *, sum(cnt) OVER (PARTITION BY {keys} area, product_name) AS total,
         count(*) OVER (PARTITION BY {keys} area, product_name) AS n_cities,
         row_number() OVER (PARTITION BY {keys} area, product_name
                            ORDER BY cnt DESC, city_name ASC) AS pos
  FROM per_city
),
shown AS (
  SELECT *, (cnt * 100) // total AS share FROM ordered WHERE pos <= 2
)
SELECT {keys} area, product_name, max(total)::BIGINT AS total,
  string_agg(city_name || ' ' || share::VARCHAR || '%', ', ' ORDER BY pos)
  || CASE WHEN max(n_cities) > 2
          THEN ', 其他 ' || (100 - sum(share))::VARCHAR || '%' ELSE '' END AS city_remark
FROM shown
GROUP BY ALL
"""

PRODUCT_CITY_REMARK_SQL = _REMARK_SQL.format(join=CLICK_JOIN_SQL, keys="")

HOT_PRODUCTS_REPORT_SQL = f"""
SELECT area, product_name, click_cnt, city_remark, rank FROM (
  SELECT area, product_name, total AS click_cnt, city_remark,
         (rank() OVER (PARTITION BY area ORDER BY total DESC))::INTEGER AS rank
  FROM ({PRODUCT_CITY_REMARK_SQL}) r
) t WHERE rank <= 3
"""

HOT_PRODUCTS_BEYOND_TOP3_SQL = f"""
SELECT area, product_name, click_cnt, city_remark, rank FROM (
  SELECT area, product_name, total AS click_cnt, city_remark,
         (rank() OVER (PARTITION BY area ORDER BY total DESC))::INTEGER AS rank
  FROM ({PRODUCT_CITY_REMARK_SQL}) r
) t WHERE rank > 3 ORDER BY rank DESC
"""

HOT_PRODUCTS_DAILY_SQL = f"""
SELECT action_date, area, product_name, click_cnt, city_remark, rank FROM (
  SELECT action_date, area, product_name, total AS click_cnt, city_remark,
         (rank() OVER (PARTITION BY action_date, area ORDER BY total DESC))::INTEGER AS rank
  FROM ({_REMARK_SQL.format(join=CLICK_JOIN_SQL, keys="action_date,")}) r
) t WHERE rank <= 3
"""

VALID_CLICK_ACTIONS_SQL = "SELECT * FROM visit_actions WHERE click_product_id > -1"

CLICK_STAR_JOIN_SQL = f"""
SELECT user_id, session_id, action_time, click_product_id, city_id,
       product_name, city_name, area
FROM ({CLICK_JOIN_SQL}) j
"""


# Jobs over a table folder: each reads the tables it needs and returns the result.

def run_hot_products_report(spark: SparkSession, folder: str, n: int = 3,
                            database: str = "shop_reports", table: str | None = None) -> DataFrame:
    """Flagship job: inputs stored in and read back from the catalog, report written as a table.

    Without a ``table`` name each run writes a table of its own.
    """
    from clickforge.session import work_dir
    from clickforge.sources.catalog import run_table

    register_inputs(spark, folder, database, location=work_dir(spark, f"{database}-db"))
    return hot_products_from_catalog(spark, database, table or run_table("hot_products"), n)


def run_hot_products_report_sql(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The flagship report through Spark SQL over temporary views of the tables."""
    return hot_products_report_sql(spark, *load_inputs(spark, folder), n=n)


def run_hot_products_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Top three products per area by clicks, without the city remark."""
    return hot_products_top(*load_inputs(spark, folder), n=3)


def run_hot_products_beyond_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked below third in their area, with city remark, worst rank first."""
    return hot_products_beyond_top(*load_inputs(spark, folder), n=3)


def run_area_product_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per sales area and product name; ids sharing a name merge."""
    return area_product_clicks(*load_inputs(spark, folder))


def run_area_product_click_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every area and product with its clicks and its rank within the area."""
    return area_product_click_rank(*load_inputs(spark, folder))


def run_product_city_remark(spark: SparkSession, folder: str) -> DataFrame:
    """Per area and product: total clicks and the remark on its two leading cities."""
    return product_city_remarks(*load_inputs(spark, folder)).select(
        "area", "product_name", "total", "city_remark")


def run_valid_click_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Visit-log rows that are real product clicks (click_product_id > -1)."""
    return valid_clicks(read_table(spark, folder, "visit_actions", VISIT_COLUMNS))


def run_click_star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each real click with its product name, city and area."""
    joined = click_star_join(*load_inputs(spark, folder),
                             columns=["user_id", "session_id", "action_time",
                                      "click_product_id", "city_id"])
    return joined.select("user_id", "session_id", "action_time", "click_product_id",
                         "city_id", "product_name", "city_name", "area")


def run_hot_products_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The hot-products report computed separately for each load day."""
    return hot_products_daily(*load_inputs(spark, folder), n=3)


def run_visit_actions_catalog_scan(spark: SparkSession, folder: str,
                                   database: str = "shop_warehouse", table: str | None = None) -> DataFrame:
    """Store the visit log as a catalog table, make its database current, read it by name.

    Without a ``table`` name each run writes a table of its own.
    """
    from clickforge.sources.catalog import read_by_name, run_table, save_as_table
    from clickforge.session import work_dir

    actions = read_table(spark, folder, "visit_actions", VISIT_COLUMNS)
    table = table or run_table("visit_actions")
    save_as_table(actions, database, table,
                  location=work_dir(spark, f"{database}-db"))
    return read_by_name(spark, database, table)
