"""Words of a batch of texts as numpy arrays: where they stand and a 64-bit hash of each.

Words are runs of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8, so the
texts are cut as bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of the splitmix generator)."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stirred(x: np.ndarray) -> np.ndarray:
    """The same in place and with fewer steps, for sums of products that are already well spread."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUE = mixed(np.arange(256))


@lru_cache(1)
def _weights(size: int) -> np.ndarray:
    return mixed(np.arange(1, size + 1)) | np.uint64(1)


def weights(size: int) -> np.ndarray:
    """An odd 64-bit factor for each position in a word."""
    return _weights(1 << max(8, size - 1).bit_length())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column without nulls, and where each text starts, with the end last."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2] if len(column) else None
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


@dataclass
class Words:
    """``starts`` and ``ends`` in ``data``; text i has the words from ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A hash of each word: the sum of its byte values times the factors of their positions."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        size = self.ends - self.starts
        total = np.cumsum(size)
        where = np.arange(total[-1]) - np.repeat(total - size, size)
        value = BYTE_VALUE[self.data[where + np.repeat(self.starts, size)]]
        value *= weights(int(size.max()))[where]
        return stirred(np.add.reduceat(value, total - size))

    def text_of(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words_of(column: pa.Array, lower: bool = False) -> Words:
    """Find the words of each text; ``lower`` first turns A-Z into a-z."""
    data, at = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = IS_WORD[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return Words(data, starts, ends, np.searchsorted(starts, at))


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of a text, and where each text's runs start.

    A text with fewer words has one run: all its words.  A text without words has none.
    """
    count = np.diff(first)
    runs = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) - np.repeat(begin[:-1] - first[:-1], runs)
    end = np.repeat(first[1:], runs)
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = at + k < end
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(there, hashes[np.minimum(at + k, len(hashes) - 1)], np.uint64(k)) if len(at) else out
    return stirred(out), begin


def windows(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on; positions too near the end are left out."""
    total, part = None, BYTE_VALUE[data]
    done, width, factor = 0, 1, 0x9E3779B97F4A7C15
    while True:
        if size & width:
            if total is None:
                total = part.copy()
            else:
                n = len(data) - done - width + 1
                total = total[:max(n, 0)] * np.uint64(factor)
                total += part[done:done + len(total)]
            done += width
        if done == size:
            return stirred(total)
        n = max(len(part) - width, 0)
        doubled = part[:n] * np.uint64(factor)
        doubled += part[width:width + n]
        part = doubled
        width, factor = 2 * width, factor * factor % 2**64
