"""Reports over the user-account export: age statistics, seeded folds,
repeated records, ordered ages and the ``Name:`` label function."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.naming import prefix_name, register_prefix_function
from clickforge.operators.aggregates import count_by_record, seeded_fold, seeded_slice_sum
from clickforge.operators.ranking import first_n
from clickforge.sources.tables import read_table

USER_COLUMNS = ["user_id", "username", "age", "registered_at"]


def age_average(users: DataFrame) -> DataFrame:
    """Mean stated age over rows with an age; null when no row has one."""
    return users.agg(F.avg("age").cast("double").alias("avg_age"))


def age_sum(users: DataFrame) -> DataFrame:
    """Sum of stated ages; null when no row has one."""
    return users.agg(F.sum("age").cast("bigint").alias("age_sum"))


def smallest_ages(users: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` smallest ages, ascending, duplicates kept, with their position."""
    ages = users.where(F.col("age").isNotNull()).select("age")
    return first_n(ages, [F.col("age").asc()], n).select("pos", "age")


def prefixed_usernames(users: DataFrame, via_sql: bool = True,
                       function_name: str = "prefix_name") -> DataFrame:
    """``Name:`` + username per row, through the SQL-callable function by default."""
    if not via_sql:
        return users.select("user_id", prefix_name(F.col("username")).alias("label"))
    spark = users.sparkSession
    register_prefix_function(spark, function_name)
    view = f"users_{uuid.uuid4().hex[:8]}"
    users.select("user_id", "username").createOrReplaceTempView(view)
    return spark.sql(f"SELECT user_id, {function_name}(username) AS label FROM {view}")


def load_users(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "site_users", columns or USER_COLUMNS)


# Jobs over a table folder.

def run_user_age_average(spark: SparkSession, folder: str) -> DataFrame:
    """Average stated age over the user export, nulls skipped."""
    return age_average(load_users(spark, folder, ["age"]))


def run_user_age_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of stated ages over the user export."""
    return age_sum(load_users(spark, folder, ["age"]))


def run_usernames_prefixed(spark: SparkSession, folder: str) -> DataFrame:
    """Usernames labelled 'Name:' by a function registered for SQL."""
    return prefixed_usernames(load_users(spark, folder, ["user_id", "username"]))


def run_seeded_fold_sum(spark: SparkSession, folder: str, seed: int = 10,
                        slices: int = 2) -> DataFrame:
    """Sum of ages with the seed added once per slice and once for the merge."""
    return seeded_fold(load_users(spark, folder, ["age"]), "age", seed, slices)


def run_seeded_slice_aggregate(spark: SparkSession, folder: str, seed: int = 10,
                               slices: int = 4) -> DataFrame:
    """Seeded sum per user_id slice, then across slices; empty slices add their seed."""
    users = load_users(spark, folder, ["user_id", "age"])
    return seeded_slice_sum(users.withColumn("slice", F.pmod(F.col("user_id"), F.lit(slices))),
                            "age", "slice", seed, slices)


def run_repeated_user_records(spark: SparkSession, folder: str) -> DataFrame:
    """How often each distinct whole record occurs in the user export."""
    return count_by_record(load_users(spark, folder), "copies")


def run_smallest_ages(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ten smallest stated ages, ascending, duplicates kept."""
    return smallest_ages(load_users(spark, folder, ["age"]), n)


def run_users_json_append(spark: SparkSession, folder: str) -> DataFrame:
    """Users written as JSON Lines to a new folder, appended once more, read back."""
    from clickforge.session import work_dir
    from clickforge.sinks.snapshot import append_json_lines, write_json_lines
    from clickforge.sources.files import read_json_lines

    users = load_users(spark, folder)
    path = work_dir(spark, "users_json_append")
    write_json_lines(users, path)
    append_json_lines(users, path)
    back = read_json_lines(spark, path, tuple(users.columns))
    return back.select(F.col("user_id").cast("bigint"), F.col("username").cast("string"),
                       F.col("age").cast("bigint"), F.col("registered_at").cast("timestamp"))


# Reference SQL (DuckDB) over views named after the tables.
USER_AGE_AVERAGE_SQL = "SELECT avg(age)::DOUBLE AS avg_age FROM site_users"
USER_AGE_SUM_SQL = "SELECT sum(age)::BIGINT AS age_sum FROM site_users"
USERNAMES_PREFIXED_SQL = "SELECT user_id, 'Name:' || username AS label FROM site_users"
SEEDED_FOLD_SUM_SQL = "SELECT (10 * 3 + coalesce(sum(age), 0))::BIGINT AS total FROM site_users"
SEEDED_SLICE_AGGREGATE_SQL = "SELECT (10 * 5 + coalesce(sum(age), 0))::BIGINT AS total FROM site_users"
REPEATED_USER_RECORDS_SQL = """
SELECT user_id, username, age, registered_at, count(*)::BIGINT AS copies
FROM site_users GROUP BY ALL
"""
USERS_TWICE_SQL = """
SELECT user_id, username, age, registered_at FROM site_users
UNION ALL
SELECT user_id, username, age, registered_at FROM site_users
"""
SMALLEST_AGES_SQL = """
SELECT (row_number() OVER (ORDER BY age))::INTEGER AS pos, age
FROM site_users WHERE age IS NOT NULL ORDER BY age LIMIT 10
"""
