"""Order enrichment over a mixed text drop of order files and product files.

A file whose name contains ``order`` holds orders (``id, pid, amount``);
any other file holds products (``pid, pname``).  A product id can appear again
further down with a new name; the last line wins, in (file name, line number)
order.  Each order gets its product's current name, or null when the product
is unknown.

Two join strategies give the same result: a broadcast lookup when the product
list is small enough (checked by row count), and a keyed sort-merge join for
product lists too large to copy to every task.  One product draws a large
share of all orders, so the keyed join first finds the products holding more
orders than an average shuffle partition, splits each such product's orders
over several reducers by a hash of the order, and copies only those products
once per split; all other products and orders are shuffled once, as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.compute import with_computed
from clickforge.functions.text import is_blank, is_digits
from clickforge.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join
from clickforge.sources.tables import read_table

TAGGED_COLUMNS = ["file_name", "line_no", "kind", "id", "pid", "amount", "pname"]


def tag_lines(lines: DataFrame, marker: str = "order") -> tuple[DataFrame, DataFrame]:
    """(good tagged rows, bad rows) of a mixed drop of order and product lines.

    Blank lines are skipped.  Orders need three fields with a numeric third;
    products need two fields with a non-empty first.
    """
    fields = F.col("_fields")
    n = F.size(fields)
    is_order = F.col("file_name").contains(marker)
    order_ok = (n >= 3) & is_digits(F.when(n >= 3, fields[2]))
    product_ok = (n >= 2) & (F.length(fields[0]) > 0)
    staged = (with_computed(lines.where(~is_blank(F.col("line"))),
                            _fields=F.split(F.col("line"), "\t", -1))
              .withColumn("kind", F.when(is_order, "order").otherwise("product"))
              .withColumn("_ok", F.when(is_order, order_ok).otherwise(product_ok)))
    good = staged.where(F.col("_ok")).select(
        "file_name", "line_no", "kind",
        F.when(is_order, fields[0]).alias("id"),
        F.when(is_order, fields[1]).otherwise(fields[0]).alias("pid"),
        F.when(is_order, fields[2]).try_cast("int").alias("amount"),
        F.when(~is_order, fields[1]).alias("pname"))
    bad = staged.where(~F.col("_ok")).select("file_name", "line_no", "kind", "line")
    return good, bad


def orders_of(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("kind") == "order").select("file_name", "line_no", "id", "pid",
                                                         "amount")


def latest_product_names(tagged: DataFrame) -> DataFrame:
    """The current name of each product id: its last product line wins.

    ``max_by`` over the (file name, line number) position is an ordinary
    aggregate with a partial step, so no product's lines are gathered in one
    place.
    """
    products = tagged.where(F.col("kind") == "product")
    return products.groupBy("pid").agg(
        F.max_by("pname", F.struct("file_name", "line_no")).alias("pname"))


def enrich_orders(orders: DataFrame, names: DataFrame, strategy: str = "broadcast",
                  max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Each order with its product's current name; unknown products give null."""
    joined = lookup_join(orders, names, "pid", "left", strategy, max_rows)
    return joined.select("id", "pname", "amount")


def observe_order_totals(orders: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation counting orders and summing amounts as they pass."""
    obs = Observation("order_totals")
    observed = orders.observe(obs, F.count(F.lit(1)).alias("orders"),
                              F.sum("amount").alias("amount_total"))
    return observed, obs


def load_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_files", ["file_name", "line_no", "line"])


# Jobs over a table folder.

def run_shop_files_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged lines; bad lines are written to a quarantine with file and line number."""
    from clickforge.session import work_dir

    good, bad = tag_lines(load_lines(spark, folder))
    bad.write.mode("overwrite").parquet(work_dir(spark, "shop_files_quarantine"))
    return good.select(*TAGGED_COLUMNS)


def run_product_name_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The current name of each product id: its last product line wins."""
    good, _ = tag_lines(load_lines(spark, folder))
    return latest_product_names(good)


def _enrich_and_write(spark: SparkSession, folder: str, strategy: str) -> DataFrame:
    from clickforge.session import work_dir
    from clickforge.sinks.text import write_tsv

    from clickforge.sinks.snapshot import store_and_reload

    good, _ = tag_lines(load_lines(spark, folder))
    enriched = store_and_reload(
        enrich_orders(orders_of(good), latest_product_names(good), strategy),
        work_dir(spark, f"orders_enriched_{strategy}_rows"))
    write_tsv(enriched, work_dir(spark, f"orders_enriched_{strategy}"), ["id", "pname", "amount"])
    return enriched


def run_order_enrich_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with their product's current name, the product list broadcast; written as TSV."""
    return _enrich_and_write(spark, folder, "broadcast")


def run_order_enrich_shuffle(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with their product's current name by a salted keyed join; written as TSV."""
    return _enrich_and_write(spark, folder, "salted")


def run_order_amount_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and amount total gathered during the enrichment write itself."""
    from clickforge.session import work_dir
    from clickforge.sinks.text import write_tsv

    good, _ = tag_lines(load_lines(spark, folder))
    orders, obs = observe_order_totals(orders_of(good))
    enriched = enrich_orders(orders, latest_product_names(good), "broadcast")
    write_tsv(enriched, work_dir(spark, "orders_enriched_observed"), ["id", "pname", "amount"])
    totals = obs.get
    return spark.createDataFrame([(int(totals["orders"]), totals["amount_total"])],
                                 "orders bigint, amount_total bigint")


# Reference SQL (DuckDB) over views named after the tables.
TAGGED_SQL = r"""
  SELECT file_name, line_no, kind,
         CASE WHEN kind = 'order' THEN f[1] END AS id,
         CASE WHEN kind = 'order' THEN f[2] ELSE f[1] END AS pid,
         CASE WHEN kind = 'order' THEN f[3]::INTEGER END AS amount,
         CASE WHEN kind = 'product' THEN f[2] END AS pname
  FROM (SELECT file_name, line_no, string_split(line, chr(9)) AS f,
               CASE WHEN contains(file_name, 'order') THEN 'order' ELSE 'product' END AS kind
        FROM shop_files WHERE NOT regexp_full_match(line, '\s*')) s
  WHERE (kind = 'order' AND len(f) >= 3 AND regexp_full_match(f[3], '[0-9]+'))
     OR (kind = 'product' AND len(f) >= 2 AND f[1] <> '')
"""

SHOP_FILES_TAG_SQL = f"SELECT * FROM ({TAGGED_SQL}) t"

PRODUCT_NAME_LATEST_SQL = f"""
SELECT pid, arg_max(pname, (file_name, line_no)) AS pname
FROM ({TAGGED_SQL}) t WHERE kind = 'product' GROUP BY pid
"""

ORDER_ENRICH_SQL = f"""
SELECT o.id, p.pname, o.amount
FROM (SELECT * FROM ({TAGGED_SQL}) t WHERE kind = 'order') o
LEFT JOIN ({PRODUCT_NAME_LATEST_SQL}) p ON p.pid = o.pid
"""

ORDER_AMOUNT_OBSERVED_SQL = f"""
SELECT count(*)::BIGINT AS orders, sum(amount)::BIGINT AS amount_total
FROM ({TAGGED_SQL}) t WHERE kind = 'order'
"""
