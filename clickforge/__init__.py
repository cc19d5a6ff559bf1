"""clickforge: batch and streaming jobs for web-shop log data on Apache Spark.

The package is organised by role:

- ``functions``  column expressions shared by the jobs (tokenising, log parsing,
  day and minute labels, the city-share remark, phone prefix buckets).
- ``operators``  DataFrame building blocks (record de-duplication, quarantine of
  bad rows, size-checked lookup joins, ranking, seeded folds, ordered limits).
- ``sources``    readers: Parquet tables, text folders, whole files, JSON, CSV,
  JDBC, catalog tables, sequence files, file inventories and message topics.
- ``sinks``      writers: tab-separated text, pair text, fixed file counts,
  prefix-partitioned output, JSON append, sequence files, typed snapshots,
  JDBC batches, additive upserts, insert-if-absent and message topics.
- ``plans``      the jobs themselves: hot products per area, ad-click reports,
  phone traffic totals, order enrichment, token counts and user-export reports.
- ``streaming``  Structured Streaming versions of the token counts and the
  ad-click application with its self-updating blacklist.

Every job is a plain function from DataFrames (or a table folder) to a
DataFrame, so Catalyst sees and optimises the whole plan.  Jobs also run by
name from the command line: ``python -m clickforge --list``.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
