"""Token ids of a corpus as Parquet files made for selective reads.

One row per document in ascending id order, with columns (doc_id, n_tokens,
tokens).  Token lists are dictionary-coded while a row group's dictionary
fits, else delta-coded (format version 2); row groups and pages are small and
carry page indexes, so that a reader that asks for a range of ids or for the
counts alone skips all other pages.

Texts are encoded exactly, but each worker encodes a piece of text that repeats
only once (see ``pieces``).
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.llm.pieces import PieceEncoder, take
from clickforge.llm.store import small_batches, stored
from clickforge.llm.words import batch_of
from clickforge.session import work_dir
from clickforge.sources.tables import read_table

END_ID = 0
#: A piece that can be encoded together with others: at most a space, then visible characters.
_SIMPLE = re.compile(r" ?\S+").fullmatch
#: Pieces passed to the library at a time; it needs many times their size while it encodes them.
GROUP = 2048

_LAYOUT = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.writer.version": "PARQUET_2_0",
}


class LibraryPieces:
    """Ids of many pieces at a time by the ``tokenizers`` library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # A task has one core, and each thread of the library keeps memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.line_feed = self._ids(["\n"])[0]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after the other, and how many each has."""
        ids, lengths = zip(*(self._group(pieces[k:k + GROUP]) for k in range(0, max(len(pieces), 1), GROUP)))
        return np.concatenate(ids), np.concatenate(lengths)

    def _group(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for a few pieces.

        A line feed before a word is a token of its own, so one long text holds all simple pieces.
        """
        simple = np.array([len(self.line_feed) == 1 and _SIMPLE(p) is not None for p in pieces], bool)
        together = self._ids(["".join("\n" + p for p, one in zip(pieces, simple) if one)])[0]
        apart = self._ids([p for p, one in zip(pieces, simple) if not one])
        begin, end = np.zeros((2, len(pieces)), np.int64)
        if simple.any():
            cuts = np.flatnonzero(together == self.line_feed[0])
            begin[simple], end[simple] = cuts + 1, np.append(cuts[1:], len(together))
        ends = len(together) + np.cumsum([len(x) for x in apart], dtype=np.int64)
        begin[~simple], end[~simple] = ends - [len(x) for x in apart], ends
        return take(np.concatenate([together, *apart]), begin, end)[0], end - begin


@lru_cache(maxsize=2)
def encoder_of(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file; it outlives a task."""
    return PieceEncoder(LibraryPieces(path))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to ``path`` in doc_id order.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Rows with a null or repeated doc_id are kept, nulls first.  Other columns
    are ignored.  ``tokenizer`` is a path that every worker can open.
    """
    kind = docs.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", docs.select("doc_id").limit(0).toArrow().schema.field(0).type),
                        ("n_tokens", pa.int64()), ("tokens", pa.list_(pa.int32()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, ids, borders in encoder_of(tokenizer).encode(batch.column(1)):
                lists = pa.ListArray.from_arrays(
                    pa.array(borders + np.arange(len(borders)), pa.int32()),
                    pa.array(np.insert(ids.view(np.int32), borders[1:], end_id)))
                yield batch_of(schema, batch.column(0)[first:last], np.diff(borders) + 1, lists)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    out = ordered.mapInArrow(encode, f"doc_id {kind.simpleString()}, n_tokens long, tokens array<int>")
    with small_batches(docs.sparkSession):
        out.write.options(**_LAYOUT).parquet(path)


def with_starts(rows: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids of all documents before a row's.

    ``rows`` carries n_tokens and the row's place, ``file`` and ``row``.  Files
    are numbered in id order (``part-<number>``), so the start is a running sum
    within a file plus the sizes of the files before it.
    """
    rows = rows.withColumn("file", F.regexp_extract("file", r"part-(\d+)", 1).cast("long"))
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(sizes, "file")
            .withColumn("start", F.col("offset") + F.col("inside")).drop("offset", "inside", "size"))


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files: doc_id, start, n_tokens and ids_crc32.

    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit
    integers; with the starts it identifies the whole token stream.  The files
    are read once, in small batches; what is left of them is stored.
    """
    files = spark.read.parquet(path)
    rows = files.select("doc_id", F.col("_metadata.file_name").alias("file"),
                        F.col("_metadata.row_index").alias("row"), "tokens")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(3)
            borders = np.asarray(tokens.offsets)
            ids = np.asarray(tokens.values).astype("<u4")
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(borders[:-1], borders[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(borders), pa.int64()), pa.array(crc, pa.int64())],
                names=["doc_id", "file", "row", "n_tokens", "ids_crc32"])

    kind = files.schema["doc_id"].dataType.simpleString()
    digests = rows.mapInArrow(digest, f"doc_id {kind}, file string, row long, n_tokens long, ids_crc32 long")
    return with_starts(stored(digests, "token-digests")).select("doc_id", "start", "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents, write the token files and describe them from what was written."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = work_dir(spark, "token-files")
    write_tokens(read_table(spark, folder, "documents", ["doc_id", "text"]), path, tokenizer)
    return read_digests(spark, path)
