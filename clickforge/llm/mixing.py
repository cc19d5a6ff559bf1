"""Mix sources to target weights by highest quotients.

The mix is counted in blocks of equal numbers of words.  Blocks go to the
sources, and each source's blocks to its shards, by the Sainte-Lague rule:
every next block goes to the highest quotient ``weight / (2 * blocks + 1)``.
The result is one whole number of blocks per source and shard.  A seeded order
of the documents then says which fill these blocks, so a rerun takes the same
documents.

A shard is a seeded share of a source's documents of a fixed expected size, so
one task never sees more than that, however large a source is, and a small
source stays whole, however large the others are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.llm.store import stored
from clickforge.llm.words import words
from clickforge.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
#: A source is repeated at most so often.
MOST_REPEATS = 3
BLOCK_WORDS = 128
SHARD_WORDS = 4_000_000


def shares(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS,
           most: int = MOST_REPEATS) -> DataFrame:
    """Add ``weight`` and ``target`` to one row per source (source, size).

    Sources in code-point order, null last, take the weights in turn.  The
    targets sum to all sizes; a target stops at ``most`` times its source's
    size and the excess is shared anew by weight until none is above.  Ordered
    by size per weight, the sources that stop are a prefix of the list, so one
    running sum finds them.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1))
    every = Window.partitionBy()
    ordered = Window.orderBy(F.col("size") / F.col("weight"), by_name_key())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    room = F.sum("size").over(every) - most * F.coalesce(F.sum("size").over(before), F.lit(0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", room / open_weight)
    stops = most * F.col("size") <= F.col("level") * F.col("weight")
    free = F.min(F.when(~stops, F.struct(F.col("size") / F.col("weight"), F.col("level")))).over(every)
    return (levels.withColumn("free", free.getField("level"))
            .withColumn("target", F.least(most * F.col("size").cast("double"),
                                          F.coalesce(F.col("free") * F.col("weight"),
                                                     most * F.col("size").cast("double"))))
            .select("source", "size", "weight", "target"))


def by_name_key() -> Column:
    return F.coalesce(F.col("source").cast("binary"), F.lit(b""))


def apportion(members: DataFrame, group: list[str], weight: str, seats: str, out: str) -> DataFrame:
    """Give each group's ``seats`` to its members by highest quotients of ``weight``.

    Awarding them one by one would take a row per seat.  The rule's result for
    fewer seats is always a part of that for more, and rounding
    ``weight / divisor`` is such a result; so we round with a divisor that
    awards a few seats too few and let only the remaining ones, at most one
    per member on average, compete by quotient.  Ties go to the larger weight,
    then to the lower hash of the member, so a rerun agrees.
    """
    each = Window.partitionBy(*group)
    total, number = F.sum(weight).over(each), F.count(F.lit(1)).over(each)
    early = F.greatest(F.col(seats) - number / 2, F.lit(0.0))
    late = F.col(seats) + number / 2 + 1
    share = F.when(total > 0, F.col(weight) / total).otherwise(0.0)
    first = F.greatest(F.ceil(share * early - 0.5), F.lit(0)).cast("long")
    some = (members.withColumn("_first", first)
            .withColumn("_most", F.ceil(share * late + 0.5).cast("long"))
            .withColumn("_left", F.col(seats) - F.sum("_first").over(each))
            .withColumn("_id", F.xxhash64(*group, *members.columns)))
    seat = F.explode(F.sequence(F.col("_first"), F.greatest("_first", "_most")))
    order = Window.partitionBy(*group).orderBy(F.desc("_quotient"), F.desc(weight), "_id")
    won = (some.filter(F.col(weight) > 0).select("*", seat.alias("_seat"))
           .withColumn("_quotient", F.col(weight) / (2 * F.col("_seat") + 1))
           .withColumn("_won", (F.row_number().over(order) <= F.col("_left")).cast("long")))
    return won.groupBy(*members.columns, "_first").agg(F.sum("_won").alias("_more")) \
        .withColumn(out, F.col("_first") + F.col("_more")).drop("_first", "_more")


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 17,
        block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """How often the mix takes each document.

    Returns (doc_id, source, size, source_size, target, copies) for every row:
    ``size`` in words, 0 for null or blank texts, which are never taken unless
    as part of a whole repeat.  A null source is a source of its own.  Repeated
    doc_ids are documents of their own.  An empty table gives an empty result.
    """
    sizes = stored(docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"),
                               F.size(words(F.col(text))).cast("long").alias("size"),
                               F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("draw")), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("size"))
    targets = shares(sources, weights, most).withColumn("one", F.lit(1))
    all_blocks = F.round(F.sum("size").over(Window.partitionBy()) / block_words).cast("long")
    quotas = apportion(targets.withColumn("all_blocks", all_blocks), ["one"], "target", "all_blocks", "blocks")
    targets = stored(targets.select("source", F.col("size").alias("source_size"), "target")
                     .join(quotas.select(F.col("source").alias("name"), "blocks"),
                           F.col("source").eqNullSafe(F.col("name")), "left")
                     .select("source", "source_size", "target", F.coalesce("blocks", F.lit(0)).alias("blocks")),
                     "mix-targets")

    shards = F.greatest(F.round(F.col("source_size") / shard_words), F.lit(1)).cast("long")
    cuts = F.broadcast(targets.select(F.col("source").alias("name"), shards.alias("shards")))
    sizes = (sizes.join(cuts, F.col("source").eqNullSafe(F.col("name")))
             .withColumn("shard", F.pmod(F.xxhash64("draw"), F.col("shards"))).drop("name", "shards"))
    cells = (sizes.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
             .join(F.broadcast(targets.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name"))))
    cells = apportion(cells.drop("name"), ["source"], "shard_size", "blocks", "shard_blocks")

    order = Window.partitionBy("source", "shard").orderBy("draw", "doc_id")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    cell = Window.partitionBy("source", "shard")
    placed = (sizes.withColumn("middle", end - F.col("size") / 2)
              .withColumn("shard_size", F.sum("size").over(cell)))
    wanted = cells.select(F.col("source").alias("name"), F.col("shard").alias("part"),
                          (F.col("shard_blocks") * block_words).alias("wanted"))
    placed = placed.join(wanted, F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("part")), "left")
    rounds = F.floor(F.col("wanted") / F.nullif("shard_size", F.lit(0)))
    rest = F.col("wanted") - rounds * F.col("shard_size")
    copies = F.when(F.col("shard_size") > 0, F.least(F.lit(most), rounds + (F.col("middle") < rest).cast("long")))
    placed = placed.withColumn("copies", F.coalesce(copies, F.lit(0)).cast("long"))
    return (placed.drop("name").join(F.broadcast(targets.withColumnRenamed("source", "name")),
                                     F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document, beside its source's size and target."""
    mixed = mix(read_table(spark, folder, "documents", ["doc_id", "text", "source"]))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
