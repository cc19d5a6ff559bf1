"""Mobile traffic totals per phone from the ragged tab-separated request log.

Each good line gives a phone with its upload and download bytes; totals are
summed per phone, written as tab-separated text, sorted by combined traffic,
split five ways by number prefix, or summarised per prefix bucket.

Traffic per phone is heavily skewed; the per-phone sums are partial
aggregates computed before the shuffle, so a hot phone arrives at its reducer
as one partial sum per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.flow import prefix_bucket, with_flow_fields
from clickforge.operators.records import split_valid
from clickforge.sources.tables import read_table

TOTAL_COLUMNS = ["phone", "up_flow", "down_flow", "sum_flow"]


def parse_flow_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows with phone, up, down, sum; bad rows with the raw line)."""
    parsed = with_flow_fields(log)
    good, bad = split_valid(parsed, "_good")
    return good.select(*TOTAL_COLUMNS), bad.select("line")


def flow_totals(flows: DataFrame) -> DataFrame:
    """Per phone: summed upload and download, and their sum."""
    sums = flows.groupBy("phone").agg(F.sum("up_flow").alias("up_flow"),
                                      F.sum("down_flow").alias("down_flow"))
    return sums.withColumn("sum_flow", F.col("up_flow") + F.col("down_flow"))


def read_totals_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Totals written as ``phone, up, down, sum`` tab-separated lines; the sum is recomputed."""
    from clickforge.sources.files import read_lines

    parts = F.split(F.col("value"), "\t", -1)
    return (read_lines(spark, path)
            .select(parts[0].alias("phone"), parts[1].cast("bigint").alias("up_flow"),
                    parts[2].cast("bigint").alias("down_flow"))
            .withColumn("sum_flow", F.col("up_flow") + F.col("down_flow")))


def sorted_by_traffic(totals: DataFrame) -> DataFrame:
    """Totals by combined traffic, largest first (a range-partitioned global sort)."""
    return totals.orderBy(F.col("sum_flow").desc())


def with_bucket(totals: DataFrame) -> DataFrame:
    return totals.withColumn("bucket", prefix_bucket(F.col("phone")))


def bucket_totals(flows: DataFrame) -> DataFrame:
    """Per prefix bucket: distinct phones, upload, download and combined bytes.

    Phones are counted exactly by first summing per phone, which also keeps
    the per-bucket step small however skewed the traffic is.
    """
    per_phone = with_bucket(flow_totals(flows))
    return (per_phone.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("phones"), F.sum("up_flow").alias("up_flow"),
                 F.sum("down_flow").alias("down_flow"))
            .withColumn("sum_flow", F.col("up_flow") + F.col("down_flow")))


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flow_log", ["line"])


# Jobs over a table folder.

def run_flow_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Good lines parsed; bad lines written with their raw text to a quarantine."""
    from clickforge.session import work_dir

    good, bad = parse_flow_log(load_log(spark, folder))
    bad.write.mode("overwrite").parquet(work_dir(spark, "flow_log_quarantine"))
    return good


def _write_totals(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    from clickforge.session import work_dir
    from clickforge.sinks.text import write_tsv

    good, bad = parse_flow_log(load_log(spark, folder))
    bad.write.mode("overwrite").parquet(work_dir(spark, "flow_log_quarantine"))
    totals = flow_totals(good)
    path = work_dir(spark, "phone_totals")
    write_tsv(totals, path, TOTAL_COLUMNS)
    return totals, path


def run_phone_flow_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-phone totals, written as tab-separated lines and read back."""
    _, path = _write_totals(spark, folder)
    return read_totals_tsv(spark, path)


def run_phone_flow_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Totals read back from their text output, sorted, and written sorted."""
    from clickforge.session import work_dir
    from clickforge.sinks.text import write_tsv

    _, path = _write_totals(spark, folder)
    ordered = sorted_by_traffic(read_totals_tsv(spark, path))
    write_tsv(ordered, work_dir(spark, "phone_totals_sorted"), TOTAL_COLUMNS)
    return ordered


def run_phone_flow_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Totals with their prefix bucket, written one directory per bucket."""
    from clickforge.session import work_dir
    from clickforge.sinks.text import write_partitioned_tsv

    from clickforge.sinks.snapshot import store_and_reload

    good, _ = parse_flow_log(load_log(spark, folder))
    totals = store_and_reload(with_bucket(flow_totals(good)),
                              work_dir(spark, "phone_totals_by_prefix_rows"))
    write_partitioned_tsv(totals, work_dir(spark, "phone_totals_by_prefix"), "bucket",
                          TOTAL_COLUMNS, values=range(5))
    return totals


def run_phone_prefix_bucket_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Phones, upload, download and combined bytes per number-prefix bucket."""
    good, _ = parse_flow_log(load_log(spark, folder))
    return bucket_totals(good).select("bucket", "phones", "up_flow", "down_flow", "sum_flow")


def run_phone_totals_n_files(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Totals written as exactly ``n`` files; one row per file with its row count."""
    from clickforge.session import work_dir
    from clickforge.sinks.text import write_n_files
    from clickforge.sources.files import entry_names, read_lines

    good, _ = parse_flow_log(load_log(spark, folder))
    path = work_dir(spark, "phone_totals_files")
    write_n_files(flow_totals(good), path, n, TOTAL_COLUMNS)
    filled = (read_lines(spark, path).groupBy(F.col("_metadata.file_name").alias("file_name"))
              .agg(F.count(F.lit(1)).alias("rows")))
    files = spark.createDataFrame([(name,) for name in entry_names(spark, path)], "file_name string")
    return files.join(filled, "file_name", "left").select("file_name", F.coalesce("rows", F.lit(0)).alias("rows"))


# Reference SQL (DuckDB) over views named after the tables.
GOOD_FLOWS_SQL = r"""
  SELECT f[2] AS phone, f[len(f) - 2]::BIGINT AS up_flow, f[len(f) - 1]::BIGINT AS down_flow
  FROM (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f, line
        FROM flow_log) s
  WHERE regexp_replace(line, '\t+$', '') <> '' AND len(f) >= 5
    AND regexp_full_match(f[len(f) - 2], '[0-9]+')
    AND regexp_full_match(f[len(f) - 1], '[0-9]+')
"""

FLOW_LOG_PARSE_SQL = f"""
SELECT phone, up_flow, down_flow, up_flow + down_flow AS sum_flow FROM ({GOOD_FLOWS_SQL}) g
"""

PHONE_FLOW_TOTALS_SQL = f"""
SELECT phone, sum(up_flow)::BIGINT AS up_flow, sum(down_flow)::BIGINT AS down_flow,
       (sum(up_flow) + sum(down_flow))::BIGINT AS sum_flow
FROM ({GOOD_FLOWS_SQL}) g GROUP BY phone
"""

PHONE_BUCKET_SQL = """
  CASE WHEN length(phone) >= 3 AND substr(phone, 1, 3) = '136' THEN 0
       WHEN length(phone) >= 3 AND substr(phone, 1, 3) = '137' THEN 1
       WHEN length(phone) >= 3 AND substr(phone, 1, 3) = '138' THEN 2
       WHEN length(phone) >= 3 AND substr(phone, 1, 3) = '139' THEN 3
       ELSE 4 END
"""

PHONE_FLOW_BY_PREFIX_SQL = f"""
SELECT *, ({PHONE_BUCKET_SQL})::INTEGER AS bucket FROM ({PHONE_FLOW_TOTALS_SQL}) t
"""

PHONE_PREFIX_BUCKET_TOTALS_SQL = f"""
SELECT bucket, count(*)::BIGINT AS phones, sum(up_flow)::BIGINT AS up_flow,
       sum(down_flow)::BIGINT AS down_flow, sum(sum_flow)::BIGINT AS sum_flow
FROM ({PHONE_FLOW_BY_PREFIX_SQL}) t GROUP BY bucket
"""
