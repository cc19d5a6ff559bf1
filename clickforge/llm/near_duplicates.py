"""Group documents whose word shingles overlap, by bottom-k sketches.

1. Every text becomes the set of its shingle hashes; the sketch is the
   ``SKETCH`` smallest.  Equal sets form one class from here on.
2. Inverted lists lead from retained values to classes.  A list is kept per run
   of ``RUN`` values that are neighbours in a sketch: two sets with the asked
   similarity share such a run but for odds of about one in ten million, while
   sets that share only a passage rarely do.
3. Each class is first compared with the smallest members of its lists.  That
   takes a few comparisons per class, however large a group of copies is, and
   joins up nearly all of it.
4. What is left are pairs in a common list but not yet in one component.  The
   sketch of their union estimates their similarity, first a short and then a
   long one, and those that may reach the limit are compared.  Texts of a list
   too long for one task are dealt anew: first by the rarest values of their
   long sketches, one of which similar sets must share, and lists that are still
   long by pairs of blocks.

A link always rests on the exact similarity of the full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.llm.components import components
from clickforge.llm.store import broadcast_if_small, stored
from clickforge.llm.words import hash_words, mix, row_borders, text_chunks
from clickforge.sources.tables import read_table

SKETCH = 48
#: Retained values of the long sketches; a smaller set is known exactly.
LONG_SKETCH = 384
RUN = 3
#: Sets of at most this size may share values but no run, and get a list per value too.
TINY = 5
#: First comparisons per class; all others follow in the last step.
FIRST_PARTNERS = 3
#: Odds that an estimate drops a pair whose similarity is just the limit.
MISSED = 1e-8
#: Longest list of runs that is compared as it is; the texts of longer ones go by their rare values.
CROWD = 256
#: Rows of a list of rare values, or of each of two parts of a longer one, that are compared at a time.
BLOCK = 2048
#: Values of sketches compared at a time.
VALUES = 1 << 21
_PAD = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each row, in order.

    A text with fewer words than ``width`` has one shingle of all its words.
    """
    words, starts, _, _ = hash_words(data, offsets)
    rows = row_borders(starts, offsets)
    rolled = words
    for k in range(1, width):
        rolled = mix(rolled[:max(len(words) - k, 0)] * _STEP + words[k:])
    for a, b in zip(rows[:-1], rows[1:]):
        if b - a >= width:
            yield np.unique(rolled[a:b - width + 1])
        elif b > a:
            one = words[a:a + 1]
            for k in range(a + 1, b):
                one = mix(one * _STEP + words[k:k + 1])
            yield one
        else:
            yield words[:0]


def sketches(docs: DataFrame, width: int, size: int = SKETCH) -> DataFrame:
    """Per row: doc_id, n (size of its set), set_id (equal for equal sets) and sketch (``size`` values at most)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column(1)):
                sizes, names, lowest = [], [], []
                for one in shingle_sets(data, offsets, width):
                    sizes.append(len(one))
                    names.append(hashlib.blake2b(one.tobytes(), digest_size=16).digest())
                    lowest.append(one[:size].astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high], pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                     pa.array(lowest, pa.list_(pa.int64()))], names=["doc_id", "n", "set_id", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n long, set_id binary, sketch array<long>")


def one_per_id(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with one row per doc_id; only texts whose id is in ``repeated`` are shuffled."""
    docs = docs.select("doc_id", "text")
    if repeated.isEmpty():
        return docs
    repeated = broadcast_if_small(repeated)
    return docs.join(repeated, "doc_id", "left_anti").unionByName(
        stored(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "repeated-texts"))


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets reach ``similarity``.

    ``docs`` has one row per doc_id.  Its texts are dealt by doc_id once, for both members of the pairs.
    """
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    texts = docs.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id", "left_semi")
    rows = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b"))
    percent = round(100 * similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, np.zeros(0, np.uint64)
        for batch in batches:
            linked = np.zeros(len(batch), bool)
            ids = batch.column(0).to_pylist()
            for low, _, data, offsets in text_chunks(batch.column(3)):
                for row, right in enumerate(shingle_sets(data, offsets, width), low):
                    if ids[row] != last:  # pairs come sorted by their first member
                        last = ids[row]
                        _, _, first, borders = next(text_chunks(batch.column(2)[row:row + 1]))
                        left = next(shingle_sets(first, borders, width))
                    both = len(np.intersect1d(left, right, assume_unique=True))
                    linked[row] = both > 0 and 100 * both >= percent * (len(left) + len(right) - both)
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(linked)) for k in (0, 1)],
                                             names=["a", "b"])

    return rows.mapInArrow(compare, "a long, b long")


def least_shared(size: int, similarity: float) -> int:
    """How many of the ``size`` smallest values of a union two similar sets share, but for odds of ``MISSED``."""
    count, below = 0, 0.0
    while True:
        below += math.comb(size, count) * similarity ** count * (1 - similarity) ** (size - count)
        if below > MISSED:
            return count
        count += 1


def _first_common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Per row the smallest value that both padded arrays hold; the padding if none."""
    both = np.sort(np.concatenate([x, y], axis=1), axis=1)
    at = (both[:, 1:] == both[:, :-1]).argmax(axis=1)
    rows = np.arange(len(x))
    return np.where(both[rows, at] == both[rows, at + 1], both[rows, at], _PAD)


def _estimates(x: np.ndarray, y: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Whether the sets behind padded sketches may reach ``similarity``, by the sketch of their union.

    A union smaller than a sketch is known whole, and then so is the answer;
    else the estimate may fall short as far as chance allows.  Also returns the first value
    of the first run that both share; the padding if none.
    """
    size = x.shape[1]
    both = np.sort(np.concatenate([x, y], axis=1), axis=1)
    again = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != _PAD)
    new = np.ones(both.shape, bool)
    new[:, 1:] = ~again
    rank = np.cumsum(new & (both != _PAD), axis=1)
    union = np.minimum(rank[:, -1], size)
    shared = (again & (rank[:, 1:] <= size)).sum(axis=1)
    likely = shared >= np.where(union < size, similarity * union - 1e-9, least_shared(size, similarity))
    steps = 2 * RUN - 2
    runs = again[:, :again.shape[1] - steps].copy()
    for k in range(2, steps + 1, 2):
        runs &= again[:, k:again.shape[1] - steps + k]
    at = runs.argmax(axis=1)
    rows = np.arange(len(x))
    return likely, np.where(runs[rows, at], both[rows, at], _PAD)


def _likely(a: np.ndarray, b: np.ndarray, start: np.ndarray, sketch: np.ndarray, rare: np.ndarray,
            similarity: float) -> np.ndarray:
    """Which pairs of rows (a, b) may reach ``similarity``, each reported by one of their common lists only."""
    keep = np.zeros(len(a), bool)
    step = VALUES // (2 * SKETCH)
    for k in range(0, len(a), step):
        part = slice(k, k + step)
        likely, first = _estimates(sketch[a[part], :SKETCH], sketch[b[part], :SKETCH], similarity)
        valued = np.flatnonzero(likely & (rare[a[part], 0] != _PAD))
        first[valued] = _first_common(rare[a[part][valued]], rare[b[part][valued]])
        keep[part] = likely & ((start[a[part]] == first) | (start[a[part]] == _PAD))
    left = np.flatnonzero(keep & (rare[a, 0] != _PAD))  # the others carry short sketches only
    step = VALUES // (2 * LONG_SKETCH)
    for k in range(0, len(left), step):
        part = left[k:k + step]
        keep[part] = _estimates(sketch[a[part]], sketch[b[part]], similarity)[0]
    return keep


def _rare_values(texts: DataFrame, similarity: float) -> DataFrame:
    """Add ``rare`` to ``texts`` (id, root, n, sketch): values of which similar sets have one in common.

    Two similar sets share a known number of values at least.  Ordered by how
    many texts hold them, the values that a set has in common with any other
    need only be followed until fewer than that number are left.
    """
    values = texts.select("id", "n", F.explode("sketch").alias("value"))
    spread = stored(values.groupBy("value").agg(F.count(F.lit(1)).alias("spread")).filter("spread > 1"),
                    "shared-values")
    least = F.least(F.ceil(F.col("n") * similarity - 1e-9), F.lit(least_shared(LONG_SKETCH, similarity)))
    held = (values.join(broadcast_if_small(spread), "value").groupBy("id", "n")
            .agg(F.sort_array(F.collect_list(F.struct("spread", "value"))).alias("held"))
            .withColumn("taken", (F.size("held") - least + 1).cast("int")).filter("taken > 0")
            .select("id", F.slice("held.value", F.lit(1), F.col("taken")).alias("rare")))
    return texts.join(held, "id")


def _in_blocks(postings: DataFrame, similarity: float, block: int) -> DataFrame:
    """Deal lists of more than ``block`` rows out by pairs of blocks; sets ``key`` and ``side``.

    A block holds texts of one band of set sizes, and similar sets are in the
    same or the next band.  Rows of ``side`` 0 are compared with all others of
    their key, those of sides 1 and 2 with the other side.  Lists within one
    component are left out.
    """
    banded = postings.withColumn("band", F.floor(F.log("n") / -math.log(0.99 * similarity)))
    bands = banded.groupBy("key", "band").agg(F.count(F.lit(1)).alias("rows"), F.min("root").alias("least"),
                                              F.max("root").alias("most"))
    parts = F.struct("band", F.ceil(F.col("rows") / block).cast("int").alias("parts"))
    lists = stored(bands.groupBy("key").agg(F.sum("rows").alias("rows"), F.min("least").alias("least"),
                                            F.max("most").alias("most"), F.collect_list(parts).alias("parts"))
                   .filter("least != most").select("key", "rows", F.map_from_entries("parts").alias("parts")),
                   "value-lists")
    rows = (banded.join(broadcast_if_small(lists), "key")
            .withColumn("part", F.pmod(F.xxhash64("id"), F.element_at("parts", F.col("band"))).cast("int")))

    def others(step: int, pair) -> Column:
        count = F.coalesce(F.try_element_at("parts", F.col("band") + step), F.lit(0))
        return F.transform(F.filter(F.sequence(F.lit(0), count), lambda x: x < count), pair)

    def pair(low, first, high, second, side):
        return F.struct(F.xxhash64("key", low, first, high, second).alias("key"), side.cast("int").alias("side"))

    band, part = F.col("band"), F.col("part")
    dealt = F.concat(
        others(0, lambda x: pair(band, F.least(part, x), band, F.greatest(part, x),
                                 F.when(part == x, 0).when(part < x, 1).otherwise(2))),
        others(1, lambda x: pair(band, part, band + 1, x, F.lit(1))),
        others(-1, lambda x: pair(band - 1, x, band, part, F.lit(2))))
    whole = F.array(F.struct("key", F.lit(0).alias("side")))
    return rows.select(F.explode(F.when(F.col("rows") <= block, whole).otherwise(dealt)).alias("task"),
                       "start", "id", "root", "n").select("task.key", "task.side", "start", "id", "root", "n")


def open_lists(postings: DataFrame, long: DataFrame, similarity: float, crowd: int = CROWD,
               block: int = BLOCK) -> DataFrame:
    """The rows that ``open_pairs`` compares, at most about two blocks of them per key.

    ``postings`` has key, start (first value of the list's run; null for a list
    of one value), id, root and n; ``long`` gives the long sketch of an id.  Only
    the texts of long lists carry it on.  For the others it would be larger than
    the text, so the short sketch alone decides whether they are compared.
    """
    postings = postings.select("key", "start", "id", "root", "n")
    crowded = stored(postings.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > crowd)
                     .select("key"), "long-lists")
    brief = long.select("id", F.slice("sketch", 1, SKETCH).alias("sketch"), F.array().cast("array<long>").alias("rare"))
    if crowded.isEmpty():
        return postings.withColumn("side", F.lit(0)).join(brief, "id")
    crowded = broadcast_if_small(crowded)
    texts = postings.join(crowded, "key", "left_semi").select("id", "root", "n").distinct()
    texts = stored(_rare_values(stored(texts.join(long, "id"), "crowded-texts"), similarity), "rare-values")
    values = texts.select("id", "root", "n", F.explode("rare").alias("key")).withColumn("start", F.col("key"))
    dealt = _in_blocks(stored(values, "value-postings"), similarity, block)
    short = postings.join(crowded, "key", "left_anti").withColumn("side", F.lit(0))
    return short.join(brief, "id").unionByName(
        dealt.join(texts.select("id", "sketch", "rare"), "id"))


def open_pairs(lists: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of a common list in different components that may reach ``similarity``.

    Takes the rows of ``open_lists``.  They come sorted by list and set size,
    and sizes of similar sets differ little, so each row is held only until the
    sizes have moved on.
    """
    most_rare = LONG_SKETCH - least_shared(LONG_SKETCH, similarity) + 1

    def padded(column: pa.Array, width: int) -> np.ndarray:
        out = np.full((len(column), width), _PAD)
        out[np.arange(width) < np.diff(np.asarray(column.offsets))[:, None]] = \
            np.asarray(column.flatten()).astype(np.uint64)
        return out

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        for batch in batches:
            start = np.asarray(batch.column(1).fill_null(-1)).astype(np.uint64)
            rows = [np.asarray(batch.column(0)), start, *(np.asarray(batch.column(k)) for k in (2, 3, 4, 5)),
                    padded(batch.column(6), LONG_SKETCH), padded(batch.column(7), most_rare)]
            old = 0 if held is None else len(held[0])
            if held is not None:
                rows = [np.concatenate(x) for x in zip(held, rows)]
            key, start, ids, root, n, side, sketch, rare = rows
            # The first row that each row can still pair with: same list, size not below the limit.
            first = np.arange(len(key))
            begin = 0
            for i in range(old, len(key)):
                while key[begin] != key[i] or n[begin] < similarity * n[i] - 1e-9:
                    begin += 1
                first[i] = begin
            reach = np.arange(len(key)) - first
            reach[:old] = 0
            for step in range(1, int(reach.max(initial=0)) + 1):
                b = np.flatnonzero(reach >= step)
                b = b[(root[b] != root[b - step]) & ((side[b] == 0) | (side[b] != side[b - step]))]
                b = b[_likely(b - step, b, start, sketch, rare, similarity)]
                if len(b):
                    x, y = ids[b - step], ids[b]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))],
                                                     names=["a", "b"])
            held = [x[begin:].copy() for x in rows]

    # A fixed number of tasks: the work grows with the pairs, not with the bytes by which Spark would merge them.
    tasks = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = lists.select("key", "start", "id", "root", "n", "side", "sketch", "rare").repartition(tasks, "key") \
        .sortWithinPartitions("key", "n")
    return ordered.mapInArrow(pairs, "a long, b long").distinct()


def groups(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Documents are linked if their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``similarity`` (whole per cents); the
    component id is the smallest doc_id that links lead to, itself included.
    Null and blank texts have no shingles and no links.  Rows with equal doc_id
    are one document.  Other columns are ignored, and an empty table gives an
    empty result.
    """
    drawn = stored(sketches(docs, width), "sketches")
    filled = drawn.filter("n > 0")
    docs = one_per_id(docs, stored(drawn.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids"))
    copies = stored(filled.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .filter("first != last").select("set_id", "first"), "equal-sets")
    copies = broadcast_if_small(copies)
    classes = (filled.join(copies, "set_id", "left").filter("first is null or first = doc_id")
               .select(F.col("doc_id").alias("id"), "n", "sketch"))

    runs = F.transform("sketch", lambda x, i: F.struct(
        F.xxhash64(x, *(F.get("sketch", i + k) for k in range(1, RUN))).alias("key"), x.alias("start")))
    single = F.transform("sketch", lambda x: F.struct(x.alias("key"), F.lit(None).cast("long").alias("start")))
    keys = F.concat(F.slice(runs, 1, F.greatest(F.size("sketch") - (RUN - 1), F.lit(0))),
                    F.when(F.col("n") <= TINY, single).otherwise(F.slice(single, 1, 0)))
    postings = classes.select("id", "n", F.inline(keys))
    lists = stored(postings.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most"))
                   .filter("least != most").select("key", "least"), "lists")
    postings = stored(postings.join(broadcast_if_small(lists), "key"), "postings")

    often = Window.partitionBy("b").orderBy(F.desc("lists"), "a")
    stars = (postings.filter("least != id").groupBy(F.col("least").alias("a"), F.col("id").alias("b"))
             .agg(F.count(F.lit(1)).alias("lists"))
             .withColumn("turn", F.row_number().over(often)).filter(F.col("turn") <= FIRST_PARTNERS).select("a", "b"))
    links = stored(confirmed(stored(stars, "first-pairs"), docs, width, similarity), "first-links")

    roots = broadcast_if_small(stored(components(links), "first-roots"))
    placed = stored(postings.join(roots, "id", "left")
                    .withColumn("root", F.coalesce("root", "id")), "placed-postings")
    unsettled = stored(placed.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most"))
                       .filter("least != most").select("key"), "open-lists")
    left = stored(placed.join(broadcast_if_small(unsettled), "key", "left_semi"), "open-postings")
    ids = broadcast_if_small(stored(left.select(F.col("id").alias("doc_id")).distinct(), "open-classes"))
    long = sketches(docs.join(ids, "doc_id", "left_semi"), width, LONG_SKETCH)
    long = stored(long.select(F.col("doc_id").alias("id"), "sketch"), "long-sketches")
    more = stored(open_pairs(open_lists(left, long, similarity), similarity), "open-pairs")
    links = links.union(confirmed(more, docs, width, similarity))

    roots = broadcast_if_small(stored(components(links), "roots"))
    return (drawn.join(copies, "set_id", "left")
            .withColumn("id", F.coalesce("first", "doc_id")).join(roots, "id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id")))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles, with the one to keep of each."""
    found = groups(read_table(spark, folder, "documents", ["doc_id", "text"]), width=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
