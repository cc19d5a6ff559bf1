"""Encode texts with a byte-level BPE vocabulary by their repeated pieces.

Such a tokenizer first splits a text at white space and between letters and
signs, and never joins what it has split.  So a text may be cut at some of
these places, and its ids are those of its pieces one after the other.  Pieces
repeat: a worker keeps the ids of those it has met and puts a text's ids
together from them, in numpy and without a Python object per piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from clickforge.llm.words import SPACES, STEP, _powers, mix, text_chunks

#: Bytes of text encoded at a time; bounds the memory of the intermediate arrays.
PART = 256 << 10
#: Bytes of ids and pieces that a worker keeps; beyond that it starts afresh.
KEPT_BYTES = 64 << 20
#: Longer pieces are told apart by a cryptographic hash.
LONG = 64
_LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_STOPS = np.isin(np.arange(256), list(b".,;:!?\"()"))
#: Last bytes of white space beyond ASCII, as UTF-8; a few more characters end in them, which only saves a cut.
_WIDE_SPACE_ENDS = np.isin(np.arange(256), [0x85, 0xA0, 0x9F, 0xA8, 0xA9, 0xAF, *range(0x80, 0x8B)])


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of the pieces of all rows.

    A piece begins with a row, where white space follows something else, and
    where a stop follows an ASCII letter.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    space = SPACES[data]
    begins = np.zeros(len(data), bool)
    begins[1:] = (space[1:] & ~(space | _WIDE_SPACE_ENDS[data])[:-1]) | (_STOPS[data[1:]] & _LETTERS[data[:-1]])
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(begins)


def piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + STEP, "right")))
        low, high = starts[first], ends[last - 1]
        if high - low <= STEP:
            power, inverse = _powers(STEP + 1)
            total = np.zeros(high - low + 1, np.uint64)
            np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * power[:high - low], out=total[1:])
            a, b = starts[first:last] - low, ends[first:last] - low
            hashes[first:last] = mix((total[b] - total[a]) * inverse[a])
        first = last
    for k in np.flatnonzero(ends - starts > LONG):
        digest = hashlib.blake2b(data[starts[k]:ends[k]].tobytes(), digest_size=8).digest()
        hashes[k] = int.from_bytes(digest, "little")
    return hashes


def take(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``values`` from each begin to its end, one after the other, and the borders between them."""
    lengths = end - begin
    borders = np.concatenate(([0], np.cumsum(lengths)))
    return values[np.repeat(begin - borders[:-1], lengths) + np.arange(borders[-1])], borders


class PieceEncoder:
    """Encodes Arrow columns; ``encode_pieces`` gives the ids of new pieces as an array and a length for each."""

    def __init__(self, encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode_pieces = encode_pieces
        self._forget()

    def _forget(self) -> None:
        #: Hashes of the known pieces in order, and the number of each piece.
        self.hashes = np.zeros(0, np.uint64)
        self.numbers = np.zeros(0, np.int32)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)
        self.pieces = 0

    def _learn(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Keep the ids of new pieces; piece number k ends where ``ends[k + 1]`` says."""
        used, n = int(self.ends[self.pieces]), len(lengths)
        while used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.pieces + n + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[used:used + len(ids)] = ids
        self.ends[self.pieces + 1:self.pieces + n + 1] = used + np.cumsum(lengths)
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.numbers = np.insert(self.numbers, place, np.arange(self.pieces, self.pieces + n))
        self.pieces += n

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each piece, -1 for new ones."""
        if not self.pieces:
            return np.full(len(hashes), -1)
        place = np.minimum(np.searchsorted(self.hashes, hashes), self.pieces - 1)
        return np.where(self.hashes[place] == hashes, self.numbers[place], -1)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """First and last row, ids and border of each row's ids, for each part of a text column; null is empty."""
        for first, last, data, offsets in text_chunks(column, PART):
            starts = piece_starts(data, offsets)
            ends = np.append(starts[1:], len(data))[:len(starts)]
            hashes = piece_hashes(data, starts, ends)
            kinds, kind = np.unique(hashes, return_inverse=True)
            if 4 * self.ends[self.pieces] + 20 * self.pieces > KEPT_BYTES:
                self._forget()
            number = self._find(kinds)
            new = np.flatnonzero(number < 0)
            if len(new):
                sample = np.empty(len(kinds), np.int64)
                sample[kind] = np.arange(len(kind))
                number[new] = self.pieces + np.arange(len(new))
                text = data.tobytes()
                self._learn(kinds[new], *self.encode_pieces(
                    [text[a:b].decode() for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())]))
            piece = number[kind]
            ids, borders = take(self.ids, self.ends[piece], self.ends[piece + 1])
            yield first, last, ids, borders[np.searchsorted(starts, offsets, "left")]
