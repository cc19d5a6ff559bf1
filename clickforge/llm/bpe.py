"""Byte-pair encoding in linear time by backtracking, and decoding by an offset table.

Applying merges one after the other gives a sequence of tokens of which each
neighbouring pair is compatible: encoding the two tokens' text gives these two
again.  Only one sequence for a text has that property.  So the encoder takes
the longest token that matches at each place, as an Aho-Corasick automaton
finds them, if it is compatible with the token before.  Where no token fits it
goes back and takes a shorter one, and never enters such a place again.

A ``tokenizers`` file gives vocabulary and merges.  Nothing is trained.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from clickforge.llm.pieces import PieceEncoder, take
from clickforge.sources.tables import read_table

#: How byte-level tokenizers split a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Compatible and other pairs that a worker keeps.
KEPT_PAIRS = 200_000
NEVER = 1 << 60


def _bytes_of_signs() -> dict[str, int]:
    """The visible character by which a vocabulary file writes each byte."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairs:
    """Vocabulary and merges of a byte-level BPE file, ready to encode and decode.

    Inside the encoder a byte is the character with its number.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        kind = spec["pre_tokenizer"] or {}
        if (spec["model"]["type"] != "BPE" or kind.get("type") != "ByteLevel" or not kind.get("use_regex", True)
                or kind.get("add_prefix_space") or spec["normalizer"] or spec["model"].get("ignore_merges")):
            raise ValueError(f"{path} is no plain byte-level BPE file")
        signs = {sign: chr(b) for sign, b in _bytes_of_signs().items()}
        ids = {"".join(map(signs.__getitem__, token)): n for token, n in spec["model"]["vocab"].items()
               if all(c in signs for c in token)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = {n: len(token) for token, n in ids.items()}
        #: Rank and result of each merge, and the two parts that a token was merged from.
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = ("".join(map(signs.__getitem__, part))
                           for part in (merge.split(" ") if isinstance(merge, str) else merge))
            pair, token = (ids[left], ids[right]), ids[left + right]
            if token in self.parts:
                raise ValueError(f"{path}: two merges make token {token}")
            self.rank[pair], self.parts[token], self.made[token] = rank, pair, rank
        self.pairs: dict[tuple[int, int], bool] = {}
        self.tokens = Automaton()
        for token, n in ids.items():
            if len(token) == 1 or n in self.parts and self._first_merge(*self.parts[n]) == self.parts[n]:
                self.tokens.add_word(token, n)
        self.tokens.make_automaton()
        self.special = special
        self.split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

        plain = {n: token.encode("latin-1") for token, n in ids.items()}
        plain |= {n: token.encode() for token, n in special.items()}
        text = [plain.get(n, b"") for n in range(max(plain) + 1)]
        self.offsets = np.concatenate(([0], np.cumsum([len(t) for t in text])))
        self.text = np.frombuffer(b"".join(text), np.uint8)

    def _edge(self, token: int, side: int) -> list[int]:
        """The tokens at one edge of ``token`` while it is merged: itself last, a single byte first."""
        edge = [token]
        while token in self.parts:
            token = self.parts[token][side]
            edge.append(token)
        return edge[::-1]

    def _first_merge(self, left: int, right: int) -> tuple[int, int] | None:
        """The first merge across the border of two tokens that are merged side by side."""
        lefts, rights = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            grows_left = self.made[lefts[i + 1]] if i + 1 < len(lefts) else NEVER
            grows_right = self.made[rights[j + 1]] if j + 1 < len(rights) else NEVER
            across = self.rank.get((lefts[i], rights[j]), NEVER)
            if across < grows_left and across <= grows_right and across < NEVER:  # equal merges go from left to right
                return lefts[i], rights[j]
            if grows_left == grows_right == NEVER:
                return None
            if grows_left <= grows_right:
                i += 1
            else:
                j += 1

    def _compatible(self, left: int, right: int) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= KEPT_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self._first_merge(left, right) is None
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word, given with one character per byte."""
        if word in self.tokens:
            return [self.tokens.get(word)]
        size = self.size
        options: list[list[int]] = [[] for _ in word]
        for end, token in self.tokens.iter(word):
            options[end + 1 - size[token]].append(token)  # the longest of a place comes last
        closed = bytearray(len(word) + 1)
        ids: list[int] = []
        at = 0
        while at < len(word):
            here = options[at]
            while here:
                token = here.pop()
                end = at + size[token]
                if not closed[end] and (not ids or self._compatible(ids[-1], token)):
                    ids.append(token)
                    at = end
                    break
            else:
                closed[at] = 1
                at -= size[ids.pop()]
        return ids

    def encode_text(self, text: str) -> list[int]:
        """Ids of a text; the strings of special tokens become these tokens."""
        ids: list[int] = []
        for part in self.split.split(text) if self.split else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for word in WORDS.findall(part):
                    ids += self.encode_word(word.encode().decode("latin-1"))
        return ids

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after the other, and how many each has."""
        found = [self.encode_text(piece) for piece in pieces]
        return np.array([n for ids in found for n in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)

    def decode(self, ids: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of rows of ids and the rows' borders in them."""
        text, filled = take(self.text, self.offsets[ids], self.offsets[ids.astype(np.int64) + 1])
        return text, filled[borders]


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> tuple[BytePairs, PieceEncoder]:
    """The worker's tables for a tokenizer file, and the pieces it knows; they outlive a task."""
    pairs = BytePairs(path)
    return pairs, PieceEncoder(pairs.encode_pieces)


def _with_column(frame: DataFrame, name: str, kind, compute) -> DataFrame:
    """``frame`` with a column that ``compute`` makes of its batches, part by part; replaces one of that name."""
    frame = frame.drop(name)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, values in compute(batch):
                yield pa.RecordBatch.from_arrays([*(c[first:last] for c in batch.columns), values],
                                                 names=[*batch.schema.names, name])

    return frame.mapInArrow(add, StructType([*frame.schema.fields, StructField(name, kind)]))


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``token_ids`` to ``docs``: the ids of the column ``text``, as the tokenizers library gives them.

    Special tokens are not added, but their strings in a text become these
    tokens.  Null and empty texts give an empty list.  All rows and columns stay,
    repeated ones too; a column of that name is replaced.  An empty table gives an
    empty result.  ``tokenizer`` is the path of a byte-level BPE file that every
    worker can open.
    """
    place = docs.drop("token_ids").columns.index("text")

    def ids(batch: pa.RecordBatch) -> Iterator[tuple[int, int, pa.Array]]:
        for first, last, found, borders in byte_pairs(tokenizer)[1].encode(batch.column(place)):
            yield first, last, pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(found.view(np.int32)))

    return _with_column(docs, "token_ids", ArrayType(IntegerType()), ids)


def decode(rows: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded`` to ``rows``: the text of the column ``token_ids``, special tokens included.

    Bytes that are no UTF-8 become replacement characters.  A null or empty list
    gives an empty text.
    """
    place = rows.drop("decoded").columns.index("token_ids")

    def texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, pa.Array]]:
        column = batch.column(place).fill_null([])
        borders = np.asarray(column.offsets)
        first = 0
        while first < len(column):  # about a million ids at a time
            last = max(first + 1, int(np.searchsorted(borders, borders[first] + (1 << 20), "right")) - 1)
            ids = np.asarray(column.values)[borders[first]:borders[last]]
            data, cuts = byte_pairs(tokenizer)[0].decode(ids, borders[first:last + 1] - borders[first])
            data = data.tobytes()
            yield first, last, pa.array([data[a:b].decode(errors="replace") for a, b in zip(cuts[:-1], cuts[1:])],
                                        pa.string())
            first = last

    return _with_column(rows, "decoded", StringType(), texts)


def ids_digest(ids: Column) -> Column:
    """SHA-256 of a list of ids as little-endian unsigned 32-bit integers."""
    @F.pandas_udf("string")
    def digest(lists: pd.Series) -> pd.Series:
        return lists.map(lambda ids: hashlib.sha256(np.asarray(ids, "<i4").tobytes()).hexdigest())

    return digest(ids)


def run_bpe_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents and decode them again: number and checksum of the ids, checksum of the decoded text."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = encode(read_table(spark, folder, "documents", ["doc_id", "text"]), tokenizer).select("doc_id", "token_ids")
    return decode(ids, tokenizer).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), ids_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
