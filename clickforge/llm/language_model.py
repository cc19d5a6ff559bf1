"""Score texts with an interpolated modified Kneser-Ney bigram model.

Spark counts words and word pairs; each task adds up its own counts first and
ships them as sorted arrays.  The model is a folder of sorted arrays:

* ``words-B.npy``: hashes of the distinct words, B taken from their top bits;
  a word's id is its place among all of them,
* ``stats-B.npy``: per word its count, the number of different words before
  it, and how many words follow it once, twice and more often,
* ``pairs-B.npy``, ``counts-B.npy``: ids of word pairs with their counts.

Workers map the arrays into memory and read only the parts that their texts
need, so the model may be larger than a worker's memory.  The folder must be
one that every worker can open, such as a mounted shared file system.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickforge.llm.store import mounted_folder
from clickforge.llm.words import hash_words, mix, row_borders, text_chunks
from clickforge.sources.tables import read_table

#: Stands for the end of a text, and so also for what precedes its first word.
END = np.uint64(0x5BD1E9955BD1E995)
#: Bytes of text whose counts a task adds up before it hands them on.
CHUNK_BYTES = 8 << 20

#: Columns of the stats arrays.
COUNT, BEFORE, ONCE, TWICE, OFTEN = range(5)


@dataclass(frozen=True)
class Discounts:
    """What to take off counts of one, two, and three or more."""

    one: float
    two: float
    more: float

    @classmethod
    def of(cls, n: np.ndarray) -> Discounts:
        """From the numbers of items that occur one to four times."""
        n1, n2, n3, n4 = (float(x) for x in n)
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        each = [k - (k + 1) * y * b / a if a and b else 0.5 * min(k, 2) for k, a, b in ((1, n1, n2), (2, n2, n3),
                                                                                       (3, n3, n4))]
        return cls(*(float(np.clip(d, 0.05, k)) for d, k in zip(each, (0.95, 1.9, 2.85))))

    def at(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0.0, self.one, self.two, self.more])[np.minimum(counts, 3).astype(np.int64)]


@dataclass(frozen=True)
class LanguageModel:
    """A model folder and the figures that all workers need."""

    folder: str
    #: Id of the first word of each bucket, and the number of words last.
    first_ids: tuple[int, ...]
    tokens: int
    #: Number of distinct pairs, and of pair buckets.
    pairs: int
    buckets: int
    pair_discounts: Discounts
    word_discounts: Discounts
    #: Words by how many different words precede them: one, two, more.
    preceded: tuple[int, int, int]

    @property
    def words(self) -> int:
        return self.first_ids[-1]


def _stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the rows with END after each row, and the place of each END."""
    hashes, starts, _, _ = hash_words(data, offsets)
    rows = row_borders(starts, offsets)
    ends = rows[1:] + np.arange(len(rows) - 1)
    stream = np.full(len(hashes) + len(ends), END)
    is_word = np.ones(len(stream), bool)
    is_word[ends] = False
    stream[is_word] = hashes
    return stream, ends


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each 64-bit key by its top 32 bits; rises with the key."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _spread(pairs: np.ndarray, buckets: int) -> np.ndarray:
    return _bucket(mix(pairs), buckets)


def _add(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order with their summed counts."""
    unique, inverse = np.unique(keys, return_inverse=True)
    return unique, *(np.bincount(inverse, c, len(unique)).astype(np.int64) for c in counts)


def _narrowest(counts: np.ndarray) -> np.ndarray:
    """The counts in half the bytes, where none is too large for that."""
    return counts.astype(np.uint32) if counts.max(initial=0) < 1 << 32 else counts


def _parcels(bucket: np.ndarray, buckets: int, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with the parts of ``columns`` that belong there, as bytes."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    columns = [c[order] for c in columns]
    filled = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays(
        [pa.array(filled, pa.int32()),
         *(pa.array([c[cuts[b]:cuts[b + 1]].tobytes() for b in filled], pa.binary()) for c in columns)],
        names=["bucket", *(f"c{k}" for k in range(len(columns)))])


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array under its final name at once, so a repeated task does no harm."""
    part = os.path.join(folder, f".{name}-{uuid.uuid4().hex}.npy")
    np.save(part, values)
    os.replace(part, os.path.join(folder, f"{name}.npy"))


@lru_cache(maxsize=4096)
def _mapped(folder: str, name: str) -> np.ndarray:
    return np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r")


def _find(folder: str, kind: str, bucket: np.ndarray, buckets: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in its bucket's sorted array, and whether it is there.

    ``bucket`` must be sorted, and the keys sorted within each bucket.
    """
    place, found = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[b], cuts[b + 1])
        known = _mapped(folder, f"{kind}-{b}")
        if len(known):
            at = np.minimum(np.searchsorted(known, keys[part]), len(known) - 1)
            place[part], found[part] = at, known[at] == keys[part]
    return place, found


def _word_ids(folder: str, first_ids: tuple[int, ...], hashes: np.ndarray) -> np.ndarray:
    """Ids of distinct, sorted word hashes; -1 for words that the model does not know."""
    buckets = len(first_ids) - 1
    bucket = _bucket(hashes, buckets)
    place, found = _find(folder, "words", bucket, buckets, hashes)
    return np.where(found, np.asarray(first_ids)[bucket] + place, -1)


def _joined(group: pd.DataFrame, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(group[column]), kind)


def train(docs: DataFrame, folder: str | None = None) -> LanguageModel:
    """Count the texts of ``docs`` and write the model to ``folder``.

    Null and blank texts are the end mark alone.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = folder or mounted_folder(docs, "language-model")
    os.makedirs(folder, exist_ok=True)
    texts = docs.select("text")
    buckets = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0), CHUNK_BYTES):
                words, counts = np.unique(_stream(data, offsets)[0], return_counts=True)
                yield _parcels(_bucket(words, buckets), buckets, words, counts.astype(np.uint32))

    def save_words(group: pd.DataFrame) -> pd.DataFrame:
        bucket = int(group["bucket"].iloc[0])
        words, counts = _add(_joined(group, "c0", np.uint64), _joined(group, "c1", np.uint32))
        _save(folder, f"words-{bucket}", words)
        _save(folder, f"seen-{bucket}", counts)
        return pd.DataFrame({"bucket": [bucket], "words": [len(words)], "tokens": [int(counts.sum())]})

    saved = texts.mapInArrow(count_words, "bucket int, c0 binary, c1 binary").groupBy("bucket").applyInPandas(
        save_words, "bucket int, words long, tokens long").collect()
    sizes = {row.bucket: row.words for row in saved}
    for bucket in set(range(buckets)) - sizes.keys():
        _save(folder, f"words-{bucket}", np.zeros(0, np.uint64))
        _save(folder, f"seen-{bucket}", np.zeros(0, np.int64))
    first_ids = tuple(int(x) for x in np.concatenate(([0], np.cumsum([sizes.get(b, 0) for b in range(buckets)]))))
    if first_ids[-1] >= 1 << 32:
        raise ValueError("more than 2**32 distinct words")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0), CHUNK_BYTES):
                words, inverse = np.unique(_stream(data, offsets)[0], return_inverse=True)
                ids = _word_ids(folder, first_ids, words).astype(np.uint64)
                end = ids[np.searchsorted(words, END)]
                second = ids[inverse]
                first = np.concatenate(([end], second[:-1]))
                pairs, counts = np.unique(first << np.uint64(32) | second, return_counts=True)
                yield _parcels(_spread(pairs, buckets), buckets, pairs, counts.astype(np.uint32))

    def merge_pairs(group: pd.DataFrame) -> pd.DataFrame:
        """Store a bucket of pairs; hand on what it says about each word as first and as second."""
        bucket = int(group["bucket"].iloc[0])
        pairs, counts = _add(_joined(group, "c0", np.uint64), _joined(group, "c1", np.uint32))
        _save(folder, f"pairs-{bucket}", pairs)
        _save(folder, f"counts-{bucket}", _narrowest(counts))
        first, second = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        how = np.minimum(counts, 3)
        after, *n = _add(first, how == 1, how == 2, how == 3)
        before, m = np.unique(second, return_counts=True)
        ids = np.concatenate([after, before])
        zeros = np.zeros(len(before), np.uint32)
        values = [np.concatenate([x.astype(np.uint32), zeros]) for x in n]
        values.append(np.concatenate([np.zeros(len(after), np.uint32), m.astype(np.uint32)]))
        home = np.searchsorted(first_ids, ids, "right") - 1
        rows = _parcels(home, buckets, ids.astype(np.uint32), *values).to_pandas()
        spectrum = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
        return rows.assign(pairs=[len(pairs)] + [0] * (len(rows) - 1),
                           spectrum=[spectrum.astype(np.int64).tobytes()] + [b""] * (len(rows) - 1))

    parts = "bucket int, c0 binary, c1 binary, c2 binary, c3 binary, c4 binary, pairs long, spectrum binary"

    def save_stats(group: pd.DataFrame) -> pd.DataFrame:
        bucket = int(group["bucket"].iloc[0])
        start, size = first_ids[bucket], first_ids[bucket + 1] - first_ids[bucket]
        ids = _joined(group, "c0", np.uint32).astype(np.int64) - start
        once, twice, often, before = (np.bincount(ids, _joined(group, f"c{k}", np.uint32), size) for k in range(1, 5))
        seen = _mapped(folder, f"seen-{bucket}")
        # Every token but the last of the corpus is followed by one, so a word's count is also that of its pairs.
        _save(folder, f"stats-{bucket}", np.stack([seen, before, once, twice, often], axis=1).astype(np.int64))
        spectrum = sum((np.frombuffer(x, np.int64) for x in group["spectrum"] if x), np.zeros(4, np.int64))
        kinds = np.bincount(np.minimum(before, 5).astype(np.int64), minlength=6)
        return pd.DataFrame({"pairs": [int(group["pairs"].sum())], "spectrum": [spectrum.tolist()],
                             "kinds": [kinds[1:].tolist()]})

    rows = (texts.mapInArrow(count_pairs, "bucket int, c0 binary, c1 binary")
            .groupBy("bucket").applyInPandas(merge_pairs, parts)
            .groupBy("bucket").applyInPandas(save_stats, "pairs long, spectrum array<long>, kinds array<long>").collect())
    spectrum = np.sum([r.spectrum for r in rows], axis=0) if rows else np.zeros(4)
    kinds = np.sum([r.kinds for r in rows], axis=0) if rows else np.zeros(5)
    return LanguageModel(folder, first_ids, sum(r.tokens for r in saved), sum(r.pairs for r in rows), buckets,
                         Discounts.of(spectrum), Discounts.of(kinds[:4]),
                         (int(kinds[0]), int(kinds[1]), int(kinds[2:].sum())))


def _score_chunk(data: np.ndarray, offsets: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Tokens, known tokens, unigram score and model score of each row."""
    stream, ends = _stream(data, offsets)
    words, inverse = np.unique(stream, return_inverse=True)
    ids = _word_ids(model.folder, model.first_ids, words)
    stats = np.zeros((len(words), 5), np.int64)
    home = np.searchsorted(model.first_ids, ids, "right") - 1
    cuts = np.searchsorted(home[ids >= 0], np.arange(len(model.first_ids)))
    known = np.flatnonzero(ids >= 0)
    for b in np.flatnonzero(np.diff(cuts)):
        part = known[cuts[b]:cuts[b + 1]]
        stats[part] = _mapped(model.folder, f"stats-{b}")[ids[part] - model.first_ids[b]]

    seen = stats[:, COUNT]
    base = np.log10((seen + 1) / (model.tokens + model.words + 1))
    # How likely a word is after any word, by how many different words precede it.
    kinds, d = max(model.pairs, 1), model.word_discounts
    spare = (d.one * model.preceded[0] + d.two * model.preceded[1] + d.more * model.preceded[2]) / kinds
    lower = (stats[:, BEFORE] - d.at(stats[:, BEFORE])) / kinds + (spare or 1.0) / (model.words + 1)
    # What the discounts of a word's followers leave for that.
    d = model.pair_discounts
    freed = d.one * stats[:, ONCE] + d.two * stats[:, TWICE] + d.more * stats[:, OFTEN]
    rest = np.where(seen > 0, freed / np.maximum(seen, 1), 1.0)

    end = np.searchsorted(words, END)
    first = np.concatenate(([end], inverse[:-1]))
    both = (ids[first] >= 0) & (ids[inverse] >= 0)
    pairs, place = np.unique(ids[first[both]].astype(np.uint64) << np.uint64(32) | ids[inverse[both]].astype(np.uint64),
                             return_inverse=True)
    bucket = _spread(pairs, model.buckets)
    order = np.argsort(bucket, kind="stable")
    at, found = _find(model.folder, "pairs", bucket[order], model.buckets, pairs[order])
    counts = np.zeros(len(pairs), np.int64)
    cuts = np.searchsorted(bucket[order], np.arange(model.buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        part = np.arange(cuts[b], cuts[b + 1])
        part = part[found[part]]
        counts[order[part]] = _mapped(model.folder, f"counts-{b}")[at[part]]
    of_pair = np.zeros(len(stream), np.int64)
    of_pair[both] = counts[place]
    higher = (of_pair - d.at(of_pair)) / np.maximum(seen[first], 1)
    score = np.log10(higher + rest[first] * lower[inverse])

    begins = np.concatenate(([0], ends[:-1] + 1))
    return (np.diff(np.concatenate((begins, [len(stream)]))), np.add.reduceat((seen > 0)[inverse].astype(np.int64), begins),
            np.add.reduceat(base[inverse], begins), np.add.reduceat(score, begins))


SCORES = pa.schema([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()),
                    ("score", pa.float64())])


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` by its scores.

    n_tokens counts the words and one end; n_known those seen in training.
    ``score`` is the log10 probability of the text, ``base_score`` that of a
    plain add-one unigram model.  The perplexity is
    ``10 ** (-score / n_tokens)``.  Null and blank texts are the end alone.
    """
    place = docs.columns.index("text")
    others = docs.drop("text", *SCORES.names)
    names = others.columns
    kept = [docs.columns.index(c) for c in names]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column(place), CHUNK_BYTES):
                values = _score_chunk(data, offsets, model)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k)[low:high] for k in kept), *(pa.array(v, f.type) for v, f in zip(values, SCORES))],
                    names=[*names, *SCORES.names])

    fields = StructType(list(others.schema.fields))
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double")):
        fields = fields.add(name, kind)
    return docs.mapInArrow(rate, fields)


def run_language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of those outside the held-out seventh."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    model = train(docs.filter(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
