"""Words of UTF-8 texts as numpy arrays.

Python operators get documents as Arrow batches. The helpers here find all
words of a batch at once, straight from the batch's bytes, and hash words and
runs of words to 64 bits, so no per-word Python objects are made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = np.uint64(0x9E3779B97F4A7C15)
_POWERS = {"table": np.array([_ODD])}  # grown on demand; a longer table begins like a shorter one

#: True for the bytes that separate words: space, tab, line ends, vertical tab, form feed.
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
#: True for ASCII bytes that are neither letters nor digits.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    if len(_POWERS["table"]) < n:
        _POWERS["table"] = np.cumprod(np.full(2 * n, _ODD, np.uint64))
    return _POWERS["table"]


def text_slices(batches, max_bytes: int = 2 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches by rows so that each holds about ``max_bytes`` of text.

    A longer text makes a slice of its own; texts are never cut.
    """
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False))
        at = 0
        while at < batch.num_rows:
            before = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, before + max_bytes, "right")))
            yield batch.slice(at, end - at)
            at = end


@dataclass
class Words:
    """All words of some texts: byte positions, and where each text's words begin."""

    data: np.ndarray  # bytes of all texts, one after another
    offsets: np.ndarray  # first byte of each text, and the end
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # first word of each text, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        size = self.end - self.start
        out = np.zeros(len(size), np.uint64)
        for i in range(0, len(size), 100_000):  # bounds the arrays that are as long as the text
            part = size[i : i + 100_000]
            begin = np.cumsum(part) - part
            place = np.arange(part.sum()) - np.repeat(begin, part)
            value = self.data[place + np.repeat(self.start[i : i + 100_000], part)].astype(np.uint64) + np.uint64(1)
            value *= _powers(int(part.max()))[place]
            out[i : i + 100_000] = mix(np.add.reduceat(value, begin) ^ part.astype(np.uint64))
        return out

    def joined(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All words with a space after each, where each word begins there, and its size."""
        size = self.end - self.start
        begin = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(begin, size)
        at = begin + np.arange(len(size))
        out = np.full(int(size.sum()) + len(size), 32, np.uint8)
        out[np.repeat(at, size) + place] = self.data[np.repeat(self.start, size) + place]
        return out, at, size

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``size`` words within one text, and the runs' hashes."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        value = np.zeros(n, np.uint64)
        for j in range(size):
            value = value * _ODD + hashes[j : n + j]
        whole = np.flatnonzero(np.arange(n) + size <= np.repeat(self.first[1:], self.counts)[:n])
        return whole, mix(value[whole])


def find_words(texts: pa.Array, separator: np.ndarray = WHITE, fold: np.ndarray | None = None) -> Words:
    """The words of each text; null texts have none. ``fold`` maps bytes before hashing."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~separator[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    return Words(data if fold is None else fold[data], offsets, start, end, np.searchsorted(start, offsets))
