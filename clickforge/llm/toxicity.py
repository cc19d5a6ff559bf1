"""Tag toxic words with a linear-chain conditional random field and score documents.

Labels exist for documents only.  Words that occur in toxic documents far more
often than chance allows become labelled tokens, and the field is trained on
these: each word has weights for itself and its first letters, and neighbours
are tied by transition weights.  Forward and backward passes give each word's
probability of being toxic; a document's score comes from its highest one and
their sum.

Both passes run over all words of a batch at once.  The influence of a word on
another fades geometrically with their distance, so the batch is cut into
blocks that advance side by side, each warmed up on the words before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickforge.llm.words import PUNCTUATION, hash_words, row_borders, text_chunks
from clickforge.sources.tables import read_table

#: Labelled documents that the model is fitted on at most.
SAMPLE_DOCS = 4000
#: Characters of these documents at most; a document with over a fiftieth of them is not fitted on.
SAMPLE_CHARS = 8_000_000
#: Of these, documents per class whose words train the field.
CHAIN_DOCS = 400
TABLE_BITS = 20
PREFIXES = (4, 6)
#: Keep a prefix apart from a word of the same letters.
PREFIX_SALTS = (0x9E3779B97F4A7C15, 0x3C6EF372FE94F82A)
BLOCK, WARM_UP = 128, 64


@dataclass
class ToxicityModel:
    """Weights of the field and of the document score."""

    #: Weight of a form in the slot that the first bits of its hash name; the last bits tell forms of a slot apart.
    words: np.ndarray
    tags: np.ndarray
    #: Odds of a toxic word: first of a text; after a clean word; after a toxic one.
    chain: np.ndarray
    document: np.ndarray


def _slot(forms: np.ndarray) -> np.ndarray:
    return (forms >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _forms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each bare word and of its prefixes; spans; row borders."""
    hashes, starts, ends, short = hash_words(data, offsets, PUNCTUATION, PREFIXES)
    salted = [hashes, *(h + np.uint64(k) for h, k in zip(short, PREFIX_SALTS))]
    return np.stack(salted), starts, ends, row_borders(starts, offsets)


def _passes(odds: np.ndarray, first: np.ndarray, last: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of the toxic state for every word.

    With two states each message is one ratio, and a step is a division of two
    linear terms.
    """
    n = len(odds)
    start, after_clean, after_toxic = np.exp(chain)
    share = lambda x: (1 / (1 + x), x / (1 + x))
    (cc, ct), (tc, tt) = share(after_clean), share(after_toxic)
    begins = np.arange(0, n, BLOCK)
    forward, backward = np.empty(n), np.empty(n)
    ratio = np.ones(len(begins))
    for step in range(-WARM_UP, BLOCK):
        at = begins + step
        ok = (at >= 0) & (at < n)
        t = at[ok]
        r = ratio[ok]
        r = odds[t] * np.where(first[t], start, (ct + tt * r) / (cc + tc * r))
        ratio[ok] = r
        if step >= 0:
            forward[t] = r
    ratio = np.ones(len(begins))
    for step in range(BLOCK + WARM_UP - 1, -1, -1):
        at = begins + step
        ok = at < n
        t = at[ok]
        after = np.minimum(t + 1, n - 1)
        x = ratio[ok] * odds[after]
        r = np.where(last[t], 1.0, (tc + tt * x) / (cc + ct * x))
        ratio[ok] = r
        if step < BLOCK:
            backward[t] = r
    return forward, backward


def _borders(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of each row's first and last word, from the row borders."""
    n = rows[-1]
    first, last = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    first[rows[:-1]] = True
    last[rows[1:] - 1] = True
    return first[:n], last[:n]


def marginals(forms: np.ndarray, rows: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """Probability of each word being toxic, given all words of its text."""
    if not forms.shape[1]:
        return np.zeros(0)
    slots = _slot(forms)
    known = model.tags[slots] == forms.astype(np.uint32)
    odds = np.exp(np.clip((model.words[slots] * known).sum(axis=0, dtype=float), -25, 25))
    forward, backward = _passes(odds, *_borders(rows), model.chain)
    both = forward * backward
    return both / (1 + both)


def _row_values(p: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """What the document score reads: bias, log-odds of the top word, log of the expected toxic words.

    Words that are hardly suspicious are left out of that sum, or long texts would gather them.
    """
    total = np.concatenate(([0.0], np.cumsum(np.where(p > 0.1, p, 0.0))))
    top = np.zeros(len(rows) - 1)
    full = rows[1:] > rows[:-1]
    if full.any():
        top[full] = np.maximum.reduceat(p, rows[:-1][full])
    top = np.clip(top, 1e-6, 1 - 1e-6)
    return np.stack([np.ones(len(top)), np.log(top / (1 - top)) / 5, np.log1p(total[rows[1:]] - total[rows[:-1]])])


def document_scores(p: np.ndarray, rows: np.ndarray, model: ToxicityModel) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.document @ _row_values(p, rows), -40, 40)))


def _token_labels(forms: np.ndarray, row_of: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words whose own form or prefix is tied to toxic documents beyond chance.

    A form in k documents, all toxic by chance, has probability share ** k; we
    ask for far less than one such form among all.
    """
    kinds, place = np.unique(forms, return_inverse=True)
    place, size = place.reshape(forms.shape), len(kinds)
    share = max(toxic.mean(), 1e-3)
    least = np.log(max(size, 2)) + 4
    marked = np.zeros(forms.shape[1], bool)
    for form in place:
        pairs = np.unique(row_of.astype(np.int64) * size + form)
        docs, kind = pairs // size, pairs % size
        bad = np.bincount(kind[toxic[docs]], minlength=size)
        every = np.bincount(kind, minlength=size)
        marked |= ((bad * np.log(1 / share) > least) & (bad >= 0.9 * every))[form]
    return marked & toxic[row_of]


def fit(texts: list[str], toxic: np.ndarray, steps: int = 60) -> ToxicityModel:
    """Fit the field and the document score on labelled texts.

    Without a toxic or without a clean text there is nothing to tell apart;
    the score is then the share of toxic texts for every document.
    """
    toxic = np.asarray(toxic, bool)
    model = ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), np.zeros(1 << TABLE_BITS, np.uint32), np.array([-3.0, -3.0, -1.0]), np.zeros(3))
    if not toxic.any() or toxic.all():
        model.document[0] = 4.0 if len(toxic) and toxic.all() else -4.0
        return model
    parts = [_forms(data, offsets) for _, _, data, offsets in text_chunks(pa.array(texts, pa.large_string()))]
    forms = np.concatenate([p[0] for p in parts], axis=1)
    counts = np.concatenate([np.diff(p[3]) for p in parts])
    row_of = np.repeat(np.arange(len(texts)), counts)
    labels = _token_labels(forms, row_of, toxic)

    chosen = np.concatenate([np.flatnonzero(toxic)[:CHAIN_DOCS], np.flatnonzero(~toxic)[:CHAIN_DOCS]])
    keep = np.isin(row_of, chosen)
    x, y = forms[:, keep], labels[keep].astype(float)
    rows = np.concatenate(([0], np.cumsum(counts[np.sort(chosen)])))
    first, last = _borders(rows)
    before = np.concatenate(([0.0], y[:-1]))
    kinds = [first, ~first & (before == 0), ~first & (before == 1)]
    # Transition odds of the labelled tokens; the word weights then learn what these leave open.
    model.chain = np.array([np.log((y[k].sum() + 0.5) / ((1 - y[k]).sum() + 0.5)) for k in kinds])
    used, inverse = np.unique(x, return_inverse=True)
    inverse = inverse.reshape(x.shape)
    weights, grown = np.zeros(len(used)), np.full(len(used), 1e-8)
    for _ in range(steps):
        odds = np.exp(np.clip(weights[inverse].sum(axis=0), -25, 25))
        forward, backward = _passes(odds, first, last, model.chain)
        p = forward * backward / (1 + forward * backward)
        slope = sum(np.bincount(i, p - y, len(used)) for i in inverse) + 0.02 * weights
        grown += slope ** 2
        weights -= slope / np.sqrt(grown)
    order = np.argsort(np.abs(weights))  # of forms that share a slot the heaviest stays
    place = _slot(used[order])
    model.words[place], model.tags[place] = weights[order], used[order].astype(np.uint32)

    every = np.concatenate(([0], np.cumsum(counts)))
    values, target = _row_values(marginals(forms, every, model), every), toxic.astype(float)
    for _ in range(200):  # logistic regression of three weights; the bounded curvature keeps each step safe
        p = 1 / (1 + np.exp(-np.clip(model.document @ values, -40, 40)))
        slope = values @ (p - target) + 0.05 * model.document
        curve = (values * np.maximum(p * (1 - p), 0.02)) @ values.T + 0.05 * np.eye(3)
        model.document -= np.linalg.solve(curve, slope)
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS, characters: int = SAMPLE_CHARS) -> ToxicityModel:
    """Fit on labelled documents, drawn by a hash of their id: at most ``sample``, with at most ``characters``.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; null is
    no label).  The fit runs in a task; the texts never reach the driver.
    """
    drawn = (labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id")
             .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(sample))
    found = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    so_far = F.sum("chars").over(Window.orderBy(F.xxhash64("doc_id"), "chars"))
    sizes = found.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"))
    fitting = (sizes.filter(F.col("chars") <= characters // 50).withColumn("so_far", so_far)
               .filter(F.col("so_far") <= characters).select("doc_id").distinct())

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(text or "", toxic) for batch in batches
                for text, toxic in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        model = fit([r[0] for r in rows], np.array([r[1] for r in rows], dtype=int))
        yield pa.RecordBatch.from_arrays([pa.array([getattr(model, name).tobytes()]) for name in parts],
                                         names=list(parts))

    parts = {"words": np.float32, "tags": np.uint32, "chain": float, "document": float}
    rows = found.join(F.broadcast(fitting), "doc_id").repartition(1).sortWithinPartitions("doc_id")
    fitted = rows.mapInArrow(fit_all, ", ".join(f"{name} binary" for name in parts)).toArrow()
    if not fitted.num_rows:
        return fit([], np.zeros(0, int))
    return ToxicityModel(*(np.frombuffer(fitted[name][0].as_py(), kind) for name, kind in parts.items()))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` to ``docs``, in place of columns of these names.

    A span is a word whose probability reaches ``threshold``: its first
    character, the character after it, and the probability.  Null and empty
    texts have no spans and get the score of a text without toxic words.
    """
    docs = docs.drop("toxicity", "toxic_spans")
    shape = docs.limit(0).toArrow().schema
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])
    place = docs.columns.index("text")

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column(place)):
                forms, starts, ends, rows = _forms(data, offsets)
                p = marginals(forms, rows, model)
                spans: list[list[dict]] = [[] for _ in range(high - low)]
                hits = np.flatnonzero(p >= threshold)
                if len(hits):
                    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                    row = np.searchsorted(rows, hits, "right") - 1
                    for r, h in zip(row, hits):
                        begin = chars[offsets[r]]
                        spans[r].append({"start": int(chars[starts[h]] - begin), "end": int(chars[ends[h]] - begin),
                                         "probability": float(p[h])})
                yield pa.RecordBatch.from_arrays(
                    [*(c[low:high] for c in batch.columns), pa.array(document_scores(p, rows, model)),
                     pa.array(spans, pa.list_(span))], names=[*shape.names, "toxicity", "toxic_spans"])

    added = StructType.fromDDL("toxicity double, toxic_spans array<struct<start: long, end: long, probability: double>>")
    fields = StructType([*docs.schema.fields, *added.fields])
    return docs.mapInArrow(tag, fields)


def fold(key: str, folds: int) -> Column:
    """A stable share of the rows by the CRC-32 of the key as text; null keys are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).filter(fold("doc_id", 5) != 0)
    scored = score(docs, train(docs, labels))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans")
