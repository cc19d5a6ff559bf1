"""Rank all documents for each item of a query set, with the roles of index and queries exchanged.

The items are few and known beforehand, the documents are many.  So the
inverted index is built over the items' terms and sent to every task, and the
documents stream through it: each one's term counts meet the items that hold
the terms.  A task keeps only the best documents of each item, and these short
lists are merged.  No document is ever shuffled.

Two passes read the documents: the first counts in how many of them each term
occurs, the second scores.  Query sets whose index would be too large for a
task are taken in blocks of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.llm.store import stored
from clickforge.llm.words import PUNCTUATION, hash_words, row_borders, text_chunks
from clickforge.sources.tables import read_table

#: Characters of items whose index is sent to the tasks at a time.
BLOCK_CHARS = 4_000_000
#: Scores held at a time.
SCORES = 1 << 22
#: Weight of the document length in per cent, and the saturation of term counts, in thousandths.
LENGTH_PERCENT, SATURATION = 75, 8


@dataclass
class ItemIndex:
    """Postings of the items' terms: those of term ``t`` are at ``borders[t]`` to ``borders[t + 1]``."""

    terms: np.ndarray
    borders: np.ndarray
    items: np.ndarray
    #: How often the item holds the term.
    repeats: np.ndarray
    n_items: int


@dataclass
class TextCounts:
    """Per row its number of terms; per row and indexed term that it holds the count."""

    lengths: np.ndarray
    row: np.ndarray
    term: np.ndarray
    count: np.ndarray


def _terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row, term hashes and row borders of each part of a text column."""
    for first, last, data, offsets in text_chunks(column):
        hashes, starts, _, _ = hash_words(data, offsets, PUNCTUATION)
        yield first, last, hashes, row_borders(starts, offsets)


def index_items(texts: pa.Array) -> ItemIndex:
    """Index the terms of a block of items; an item is known by its place in the block."""
    parts = [(np.repeat(np.arange(first, last), np.diff(borders)), hashes)
             for first, last, hashes, borders in _terms(texts)]
    item = np.concatenate([p[0] for p in parts] or [np.zeros(0, np.int64)])
    terms, term = np.unique(np.concatenate([p[1] for p in parts] or [np.zeros(0, np.uint64)]), return_inverse=True)
    pairs, repeats = np.unique(term * max(len(texts), 1) + item, return_counts=True)
    term, item = np.divmod(pairs, max(len(texts), 1))
    return ItemIndex(terms, np.searchsorted(term, np.arange(len(terms) + 1)), item, repeats, len(texts))


def count_terms(terms: np.ndarray, column: pa.Array) -> Iterator[tuple[int, int, TextCounts]]:
    """Count the indexed terms in each part of a text column."""
    for first, last, hashes, borders in _terms(column):
        lengths = np.diff(borders)
        place = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
        known = np.flatnonzero(terms[place] == hashes) if len(terms) else place[:0]
        row = np.repeat(np.arange(last - first), lengths)[known]
        pairs, count = np.unique(row * max(len(terms), 1) + place[known], return_counts=True)
        yield first, last, TextCounts(lengths, *np.divmod(pairs, max(len(terms), 1)), count)


def corpus_counts(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, the terms of all documents, and per indexed term the documents that hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, holding = np.zeros(2, np.int64), np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, _, found in count_terms(terms, batch.column(0)):
                totals += (np.count_nonzero(found.lengths), found.lengths.sum())
                holding += np.bincount(found.term, minlength=len(terms))
        used = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(([-2, -1], used))),
                                          pa.array(np.concatenate((totals, holding[used])))], names=["term", "n"])

    sums = (docs.select("text").mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    found = dict(zip(sums.column(0).to_pylist(), sums.column(1).to_pylist()))
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(t, 0) for t in range(len(terms))], np.int64)


class BestRows:
    """The ``size`` best rows of each item: highest score first, then lowest id."""

    def __init__(self, n_items: int, size: int):
        self.size = size
        self.item, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.zeros(n_items, np.int64)

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        able = (score > 0) & (score >= self.least[item])
        if not able.any():
            return
        item, score, doc = (np.concatenate(x) for x in zip(
            (self.item, self.score, self.doc), (item[able], score[able], doc[able])))
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        turn = np.arange(len(item)) - np.searchsorted(item, item)
        self.least[item[turn == self.size - 1]] = score[turn == self.size - 1]
        kept = turn < self.size
        self.item, self.score, self.doc = item[kept], score[kept], doc[kept]


def _best_of_block(docs: DataFrame, index: ItemIndex, size: int) -> DataFrame:
    """Per item place: the best documents of every task."""
    filled, total, holding = corpus_counts(docs, index.terms)
    weight = np.floor(1000 * np.log((2 * filled + 2) / (2 * holding + 1))).astype(np.int64)
    gain = np.repeat(weight, np.diff(index.borders)) * index.repeats

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(index.n_items, size)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, last, found in count_terms(index.terms, batch.column(1)):
                length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * found.lengths * filled // max(total, 1)
                value = 10 ** 9 * found.count // (1000 * found.count + SATURATION * length[found.row])
                step = max(1, SCORES // max(index.n_items, 1))
                for low in range(0, last - first, step):
                    high = min(low + step, last - first)
                    part = slice(*np.searchsorted(found.row, (low, high)))
                    term = found.term[part]
                    many = index.borders[term + 1] - index.borders[term]
                    posting = np.repeat(index.borders[term] - np.cumsum(many) + many, many) + np.arange(many.sum())
                    scores = np.zeros((high - low) * index.n_items, np.int64)
                    np.add.at(scores, np.repeat(found.row[part] - low, many) * index.n_items + index.items[posting],
                              np.repeat(value[part], many) * gain[posting])
                    hit = np.flatnonzero(scores)
                    row, item = np.divmod(hit, index.n_items)
                    best.add(item, scores[hit], ids[first + low + row])
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.doc), pa.array(best.score)],
                                         names=["place", "doc_id", "score"])

    return (docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(search, "place long, doc_id long, score long"))


def search(docs: DataFrame, items: DataFrame, size: int = 10, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``size`` best of ``docs`` (doc_id, text) per row of ``items`` (item_id, text): item_id, rank, doc_id, score.

    A term is a run of ASCII letters and digits and of all characters beyond
    ASCII, without regard to the case of A-Z.  A document scores for each term
    that it shares with the item, the more the rarer the term, the more often it
    occurs and the shorter the document, in whole numbers that are equal on
    every machine.  Equal scores rank by ascending doc_id.

    Null and empty texts hold no terms, so they are never found and find
    nothing.  Rows with a null doc_id count in the statistics but are not
    ranked.  Repeated documents are ranked one by one; repeated items each get
    their own ranks.  Other columns are ignored, and empty tables give an empty
    result.
    """
    placed = stored(items.select("item_id", "text").withColumn("place", F.monotonically_increasing_id()), "search-items")
    part = F.shiftright("place", 33)  # the partition that numbered the row
    chars = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 100).over(Window.partitionBy(part).orderBy("place"))
    blocks = placed.withColumns({"part": part, "block": F.floor(chars / block_chars)})
    found = None
    for part, block in blocks.select("part", "block").distinct().orderBy("part", "block").collect():
        members = blocks.filter((F.col("part") == part) & (F.col("block") == block)).select("place", "text") \
            .orderBy("place").toArrow()
        places = members.column(0).to_numpy()
        best = _best_of_block(docs, index_items(members.column(1).combine_chunks()), size)
        base = docs.sparkSession.createDataFrame(
            pa.table({"place": np.arange(len(places)), "item": places}), "place long, item long")
        best = stored(best.join(F.broadcast(base), "place").select("item", "doc_id", "score"), "search-results")
        found = best if found is None else found.union(best)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
    return (ranked.join(placed.select(F.col("place").alias("item"), "item_id"), "item")
            .select("item_id", "rank", "doc_id", "score"))


def run_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(read_table(spark, folder, "documents", ["doc_id", "text"]),
                  read_table(spark, folder, "benchmark", ["item_id", "text"]))
