"""As-of join: give each row the latest earlier row of the same key, within a time limit.

Joining on the key and filtering by time would build all pairs of a key, and a
window over a key's whole history puts a busy key into one task.  Here time is
cut into buckets.  What a row needs is either in its own bucket or the last row
of an earlier one, so each bucket gets one row carried over from before, and the
window runs within (key, bucket).  History rows that agree in key and time are
reduced to one first, so a bucket has no more of them than distinct times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A minute, for times in microseconds.
BUCKET = 60_000_000


def as_of_join(rows: DataFrame, history: DataFrame, key: str, time: str, value: str, within: int,
               bucket: int = BUCKET) -> DataFrame:
    """Add to each of ``rows`` the ``value`` of the latest ``history`` row that is not after it.

    ``time`` is a whole number in both tables.  A history row counts if it is at
    most ``within`` older; of several at the same time the smallest value counts.
    The value is null where nothing is found, as it is for rows with a null key
    or time; history rows with a null in these or in the value are not found.

    The rows of one key and bucket meet in one task.  If a key may have very
    many at one time, count them per (key, time) before the join.
    """
    place = F.expr(f"`{time}` div {bucket}").alias("_bucket")
    hit = F.struct(F.col(time).alias("at"), F.col("_value").alias("value")).alias("_hit")
    known = (history.filter(F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(value).isNotNull())
             .groupBy(key, time).agg(F.min(value).alias("_value")).select(key, place, time, hit))
    asked = rows.select(key, place, time, F.struct(*rows.columns).alias("_row"))
    # A fixed number of tasks: such rows compress so well that Spark would merge millions of them into one.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    # Per bucket with rows to answer, the last history row of all earlier buckets.
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    edges = (known.groupBy(key, "_bucket").agg(F.max("_hit").alias("_hit"), F.lit(False).alias("_asked"))
             .unionByName(asked.select(key, "_bucket", F.lit(True).alias("_asked")).repartition(tasks, key, "_bucket").distinct(),
                          allowMissingColumns=True)
             .groupBy(key, "_bucket").agg(F.max("_hit").alias("_hit"), F.max("_asked").alias("_asked")))
    carried = (edges.withColumn("_hit", F.last("_hit", ignorenulls=True).over(before))
               .filter("_asked").select(key, "_bucket", "_hit"))

    # Carried rows have no time and come first; history comes before rows of the same time.
    order = Window.partitionBy(key, "_bucket").orderBy(F.col(time).asc_nulls_first(), F.col("_row").isNotNull())
    latest = F.last("_hit", ignorenulls=True).over(order)
    found = (asked.unionByName(known, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
             .repartition(tasks, key, "_bucket").withColumn("_hit", latest).filter("_row is not null"))
    near = F.col("_hit.at") >= F.col(time) - within
    return found.select(*(F.col("_row")[c].alias(c) for c in rows.columns if c != value),
                        F.when(near, F.col("_hit.value")).alias(value))
