"""Find benchmark items inside documents.

A document is compared with an item through windows of the item's length.
Window and item get a 64-bit SimHash of their word shingles; fingerprints are
matched in blocks, one more than the radius, so two that differ in at most
``RADIUS`` bits agree on some block and none is missed.  A similarity over the
shingles themselves, weighted by how often each occurs, confirms a match.

Only windows that can match are built.  An item's shingles are ordered by how
many documents hold them, rarest first; a window as similar as asked must hold
one of the first few, however common the item's other phrases are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.functions.compute import with_computed
from clickforge.llm.store import broadcast_if_small, stored
from clickforge.llm.words import words
from clickforge.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: At a shingle similarity of 0.8 fingerprints differ in 10 bits on average, with a deviation of 3.
RADIUS = 22


def with_shingles(df: DataFrame, text: str, width: int = SHINGLE) -> DataFrame:
    """Add ``shingles``: a hash per run of ``width`` words, in order, case ignored.

    A text with fewer words has one shingle of them all, one without words none.
    """
    hashed = with_computed(df, _words=F.transform(words(F.lower(F.col(text))), lambda x: F.xxhash64(x)))

    def shingle(x: Column, i: Column) -> Column:
        return F.xxhash64(x, *(F.get("_words", i + k) for k in range(1, width)))

    n = F.when(F.size("_words") > 0, F.greatest(F.size("_words") - (width - 1), F.lit(1))).otherwise(0)
    return with_computed(hashed, shingles=F.slice(F.transform("_words", shingle), 1, n)).drop("_words")


def fingerprints(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of the ``shingle`` rows of each key, as one long ``print``."""
    bits = [F.sum(F.shiftright("shingle", b).bitwiseAND(F.lit(1)) * 2 - 1).alias(f"b{b}") for b in range(64)]
    value = F.lit(0).cast("long")
    for b in range(64):
        value = value.bitwiseOR(F.shiftleft((F.col(f"b{b}") > 0).cast("long"), b))
    return shingles.groupBy(*keys).agg(*bits).select(*keys, value.alias("print"))


def blocks(value: str, radius: int) -> Column:
    """The 64 bits cut into ``radius`` + 1 blocks, each with its number."""
    cuts = [round(64 * k / (radius + 1)) for k in range(radius + 2)]
    return F.array(*(F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) * 64 + k
                     for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))))


def short_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold an item of few words, word for word.

    Such an item is one shingle of its own length, whose fingerprint is its
    hash.  ``items`` has item_id, text and n_words; documents are cut once for
    each length that occurs.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, first_word int")
    for row in items.select("n_words").distinct().orderBy("n_words").collect():  # fewer than a shingle has words
        one = with_shingles(items.filter(F.col("n_words") == row.n_words), "text", row.n_words)
        one = broadcast_if_small(stored(one.select("item_id", F.col("shingles")[0].alias("shingle")), "short-items"))
        cut = with_shingles(docs, "text", row.n_words).select("doc_id", F.posexplode("shingles").alias("pos", "shingle"))
        found = found.union(cut.join(one, "shingle").groupBy("doc_id", "item_id").agg(F.min("pos")))
    return found.select("*", F.lit(1).alias("n_shingles"), F.lit(1.0).alias("similarity"))


def leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS,
          width: int = SHINGLE) -> DataFrame:
    """Every (document, item) pair where the document holds the item or a near copy.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  Returns doc_id, item_id, first_word (0-based, of the best
    window), n_shingles (of the item) and similarity.  Null and blank texts on
    either side match nothing, repeated rows count once, and an empty table on
    either side gives an empty result.

    A changed word changes ``width`` shingles, so at a similarity of 0.8 an item
    of five-word shingles may differ in a word at either end, and from about 50
    words on in one anywhere.  An item of fewer than ``width`` words must occur
    word for word.
    """
    items = (items.select("item_id", "text", F.size(words(F.col("text"))).alias("n_words"))
             .filter("item_id is not null and n_words > 0").distinct())
    short = items.filter(F.col("n_words") < width)
    items = with_shingles(items.filter(F.col("n_words") >= width), "text", width)
    wanted = stored(items.select("item_id", F.size("shingles").alias("n_item"), F.posexplode("shingles")
                                 .alias("item_pos", "shingle")), "benchmark-shingles")
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    whole = short_leaks(docs, short)
    known = broadcast_if_small(wanted.select("shingle").distinct())
    hits = stored(with_shingles(docs, "text", width).select("doc_id", F.posexplode("shingles").alias("pos", "shingle"))
                  .join(known, "shingle"), "benchmark-hits")

    # An item's rarest shingles, so many that a match cannot do without them all.
    spread = hits.groupBy("shingle").agg(F.count(F.lit(1)).alias("spread"))
    counted = wanted.join(spread, "shingle", "left").fillna(0, "spread")
    rarest = Window.partitionBy("item_id").orderBy("spread", "shingle", "item_pos")
    anchors = (counted.withColumn("rank", F.row_number().over(rarest))
               .filter(F.col("rank") <= F.floor((1 - similarity) * F.col("n_item") + 1e-9) + 1)
               .select("item_id", "n_item", "item_pos", "shingle"))
    windows = (hits.join(broadcast_if_small(stored(anchors, "benchmark-anchors")), "shingle")
               .select("doc_id", "item_id", "n_item", F.greatest(F.col("pos") - F.col("item_pos"), F.lit(0))
                       .alias("first_word")).distinct())
    windows = stored(windows, "benchmark-windows")

    held = broadcast_if_small(stored(windows.select("doc_id").distinct(), "benchmark-suspects"))
    texts = with_shingles(docs.join(held, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "text", width)
    inside = stored(texts.join(windows, "doc_id").select(
        "doc_id", "item_id", "n_item", "first_word",
        F.explode(F.slice("shingles", F.col("first_word") + 1, F.col("n_item"))).alias("shingle")), "window-shingles")

    place = ["doc_id", "item_id", "first_word"]
    of_windows = fingerprints(inside, place)
    of_items = fingerprints(wanted, ["item_id"]).withColumnRenamed("print", "item_print")
    near = (of_windows.select("*", F.explode(blocks("print", radius)).alias("block"))
            .join(of_items.select("*", F.explode(blocks("item_print", radius)).alias("block")), ["item_id", "block"])
            .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
            .select(*place).distinct())

    counts = inside.join(near, place, "left_semi").groupBy(*place, "n_item", "shingle").agg(
        F.count(F.lit(1)).alias("n"))
    of_item = wanted.groupBy("item_id", "shingle").agg(F.count(F.lit(1)).alias("m"))
    shared = counts.join(of_item, ["item_id", "shingle"], "left").groupBy(*place, "n_item").agg(
        F.sum(F.least("n", F.coalesce("m", F.lit(0)))).alias("both"), F.sum("n").alias("n_window"))
    score = F.col("both") / (F.col("n_item") + F.col("n_window") - F.col("both"))
    best = shared.withColumn("similarity", score).filter(F.col("similarity") >= similarity)
    return best.groupBy("doc_id", "item_id").agg(
        F.max_by("first_word", F.struct("similarity", -F.col("first_word"))).alias("first_word"),
        F.first("n_item").alias("n_shingles"), F.max("similarity").alias("similarity")).unionByName(whole)


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or nearly so."""
    return leaks(read_table(spark, folder, "documents", ["doc_id", "text"]),
                 read_table(spark, folder, "benchmark", ["item_id", "text"]))
