"""Words, windows and per-document sums over Arrow text columns, vectorised in numpy.

Texts stay UTF-8 bytes from Spark to numpy. A word is a run of bytes other than the six ASCII
white-space characters (space, tab, line feed, vertical tab, form feed, carriage return). Words
are represented by 64-bit hashes that are the same in every process, so tasks need no shared
dictionary and equal words meet in joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 2 << 20
#: Longer words are hashed one by one, which keeps the vectorised loop short.
LONG_WORD = 1024

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True

#: A-Z to a-z, all other bytes to themselves.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_KEEP = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (xor-shift and multiply, a bijection)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


@dataclass
class Texts:
    """A slice of rows: the Arrow rows, all their bytes, and where each row's text begins."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Per row, the sum of a value given for each byte."""
        return range_sums(flags, self.offsets)


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values[offsets[i]:offsets[i + 1]]`` for each i."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    total = np.zeros(len(values) + 1, kind)
    np.cumsum(values, out=total[1:], dtype=kind)
    return total[offsets[1:]] - total[offsets[:-1]]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[Texts]:
    """Cut Arrow batches into slices of bounded text size; a null text counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        begin = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(begin, begin[at] + SLICE_BYTES, "right")) - 1)
            yield Texts(batch.slice(at, to - at), data[begin[at] : begin[to]], begin[at : to + 1] - begin[at])
            at = to


@dataclass
class Words:
    """All words of a slice in order: byte ranges, hashes, and where each row's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def words_of(texts: Texts, lower: bool = False, stems: bool = False) -> Words:
    """Find and hash the words of a slice.

    ``lower`` folds A-Z first. ``stems`` also cuts a word where an ASCII letter is followed by an
    ASCII byte that is no letter ("end," gives "end" and ","), so that fewer distinct words remain.
    """
    data = texts.data
    n = len(data)
    if lower:
        data = FOLD[data]
    word = np.zeros(n + 2, bool)
    np.logical_not(SPACE[data], out=word[1:-1])
    edge = np.zeros(n + 1, bool)
    edge[texts.offsets] = True
    if stems:
        letter = LETTER[data]
        edge[1:-1] |= letter[:-1] & ~letter[1:] & (data[1:] < 128)
    starts = np.flatnonzero(word[1:] & (edge | ~word[:-1]))
    ends = np.flatnonzero(word[:-1] & (edge | ~word[1:]))
    hashes = span_hashes(data, starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, texts.offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, taken eight bytes at a time."""
    length = ends - starts
    out = length.astype(np.uint64) * _BASE
    if not len(starts):
        return out
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), np.uint64, padded, strides=(1,))
    todo, at = np.arange(len(starts)), 0
    while len(todo):
        left = np.minimum(length[todo] - at, 8)
        out[todo] = mixed(out[todo] ^ (eights[starts[todo] + at] & _KEEP[left]))
        at += 8
        todo = todo[(length[todo] > at) & (length[todo] <= LONG_WORD)]
    for i in np.flatnonzero(length > LONG_WORD):
        out[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return out


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the first word of each; none crosses rows."""
    n = len(words.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = words.hashes[:n].copy()
    for k in range(1, width):
        h *= _BASE
        h += words.hashes[k : k + n]
    row = words.row_of()
    first = np.flatnonzero(row[:n] == row[width - 1 :])
    return mixed(h[first]), first
