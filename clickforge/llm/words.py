"""Words of a text, in two forms that agree: Spark columns and numpy arrays.

A word is a run of characters other than the ASCII space and the control
characters tab to carriage return; comparisons ignore the case of A-Z only.

The numpy form works on the UTF-8 bytes of a whole Arrow batch at once and
never creates a Python object for a word, so a core hashes some tens of
megabytes of text a second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAP = r"[ \t-\r]+"

#: Bytes hashed at a time; bounds the memory of the intermediate arrays.
STEP = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Separators of plain words: space and tab to carriage return.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Separators of bare words: all ASCII characters but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def words(text: Column) -> Column:
    """The words of a text as an array; empty for null and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that every part of them is evenly used."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, STEP + 1)
        _POWERS[:] = [np.cumprod(np.full(size, base % (1 << 64), dtype=np.uint64))
                      for base in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _POWERS[0], _POWERS[1]


def text_chunks(column: pa.Array, limit: int = STEP) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``first`` to ``last`` of a string column as bytes and row offsets.

    A chunk holds at most ``limit`` bytes, or one longer text.  Null counts as
    empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _pieces(data: np.ndarray, separators: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut long data at separators into pieces of about STEP bytes."""
    start = 0
    while len(data) - start > STEP:
        end = start + STEP
        gaps = np.flatnonzero(separators[data[start:end]])
        while not len(gaps) and end < len(data):
            gaps = np.flatnonzero(separators[data[end:end + STEP]]) + (end - start)
            end += STEP
        if not len(gaps):
            break
        yield start, start + int(gaps[-1]) + 1
        start += int(gaps[-1]) + 1
    yield start, len(data)


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES,
               prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Hashes, first bytes and ends of all words, and hashes of their first bytes.

    ``offsets`` are the row borders; no word crosses one.  The hash of a word
    is a polynomial of its bytes, taken from running sums over the whole data.
    """
    found: list[tuple] = []
    for low, high in _pieces(data, separators):
        part = data[low:high]
        gap = separators[part]
        border = np.zeros(len(part) + 1, bool)
        border[offsets[(offsets >= low) & (offsets <= high)] - low] = True
        border[0] = border[-1] = True
        starts = np.flatnonzero(~gap & (border[:-1] | np.concatenate(([True], gap[:-1]))))
        ends = np.flatnonzero(~gap & (border[1:] | np.concatenate((gap[1:], [True])))) + 1
        power, inverse = _powers(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((_LOWER[part].astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=total[1:])
        scale, base = inverse[starts], total[starts]
        short = [mix((total[np.minimum(starts + n, ends)] - base) * scale) for n in prefixes]
        found.append((mix((total[ends] - base) * scale), starts + low, ends + low, *short))
    hashes, starts, ends, *short = (np.concatenate(x) for x in zip(*found))
    return hashes, starts, ends, short


def row_borders(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index of each row's first word, and the number of words."""
    return np.searchsorted(starts, offsets, "left")


def batch_of(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) if not isinstance(c, pa.Array) else c.cast(f.type)
                                       for c, f in zip(columns, schema)], schema=schema)
