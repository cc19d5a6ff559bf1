"""The city-share remark of the hot-products report.

Given, for one group, the number of rows per city, the remark names the two
cities with the most rows (ties broken by city name, ascending) with their
share of the group, ``<city> <share>%`` where the share is ``count * 100 / total``
rounded down.  When the group has more than two cities, a last part gives the
rest as ``<other label> <100 minus the shown shares>%``.  Parts are joined with
``", "``.

The remark is built from built-in array functions over the per-city counts of
one group, so it runs in the JVM with no Python evaluation.  The per-city
array is bounded by the number of cities, not by the number of clicks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label of the remainder part of the remark; it means "other".
OTHER_LABEL = "其他"


def with_city_remark(df: DataFrame, city_counts: str, total: str, out: str = "city_remark",
                     shown: int = 2, other_label: str = OTHER_LABEL) -> DataFrame:
    """Add the remark column from an array of ``struct(city, cnt)`` and a total.

    The leading cities and their shares are computed once in their own
    projection, then rendered, so the sort runs once per group.
    """
    ordered = F.array_sort(
        F.col(city_counts),
        lambda a, b: F.when(a["cnt"] > b["cnt"], -1)
        .when(a["cnt"] < b["cnt"], 1)
        .when(a["city"] < b["city"], -1)
        .when(a["city"] > b["city"], 1)
        .otherwise(0))
    with_share = F.transform(
        F.slice(ordered, 1, shown),
        lambda c: F.struct(c["city"].alias("city"),
                           F.floor(c["cnt"] * 100 / F.col(total)).cast("bigint").alias("share")))
    staged = df.withColumn("_shown", with_share).withColumn("_n_cities", F.size(city_counts))
    parts = F.transform(F.col("_shown"), lambda c: F.concat(c["city"], F.lit(" "),
                                                            c["share"].cast("string"), F.lit("%")))
    shown_total = F.aggregate(F.col("_shown"), F.lit(0).cast("bigint"),
                              lambda acc, c: acc + c["share"])
    rest = F.concat(F.lit(other_label + " "), (F.lit(100) - shown_total).cast("string"), F.lit("%"))
    all_parts = F.when(F.col("_n_cities") > shown, F.concat(parts, F.array(rest))).otherwise(parts)
    return staged.withColumn(out, F.array_join(all_parts, ", ")).drop("_shown", "_n_cities")
