"""Words and word shingles of whole text batches, as numpy arrays.

A batch of texts lies in one Arrow buffer. Words are found with a byte table
and hashed with running sums, so no Python object is made per word. Texts are
handled in slices of about ``SLICE_BYTES``; a longer text is a slice of its own
and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

# Bytes of 0x80 and above belong to letters outside ASCII and are never separators here.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        factors = np.full(1 << int(n - 1).bit_length(), _ODD if kind == "up" else _INVERSE, np.uint64)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors, dtype=np.uint64)
    return _powers[kind][:n]


@dataclass
class Words:
    """Words of a slice of texts: byte ranges, and which words each text owns."""

    data: np.ndarray     # lower-cased bytes of the slice
    texts: np.ndarray    # byte offsets of the texts, one more than there are texts
    starts: np.ndarray   # first byte of each word
    ends: np.ndarray     # byte after each word
    owners: np.ndarray   # word offsets of the texts, one more than there are texts

    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power("up", len(self.data)), out=sums[1:])
        return sums

    def hashes(self, prefixes: tuple[int, ...] = ()) -> np.ndarray:
        """A 64-bit hash per word; with ``prefixes``, one row per given number of leading bytes after it."""
        sums, scale = self._sums(), _power("down", len(self.data) + 1)[self.starts]
        first = sums[self.starts]
        whole = mix((sums[self.ends] - first) * scale)
        if not prefixes:
            return whole
        rows = [whole]
        for n in prefixes:
            rows.append(mix((sums[np.minimum(self.starts + n, self.ends)] - first) * scale + np.uint64(n)))
        return np.stack(rows)

    def text(self, word: int) -> str:
        return self.data[self.starts[word]:self.ends[word]].tobytes().decode("utf-8", "replace")


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, text offsets) per slice; null texts count as empty."""
    column = texts.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(column))
        yield begin, data[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin]
        begin = end


def words(texts: pa.Array, separators: np.ndarray = BLANKS) -> Iterator[tuple[int, Words]]:
    """(index of the first text, words) per slice, with A-Z lower-cased."""
    for begin, raw, offsets in slices(texts):
        data = LOWER[raw]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~separators[data]
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        first[edges] = inside[1:-1][edges]           # a text's end is a word's end
        last[edges - 1] = inside[1:-1][edges - 1]
        starts = np.flatnonzero(first)
        yield begin, Words(data, offsets, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and the offsets of each text's own among them.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    one = found.hashes()
    counts = np.diff(found.owners)
    if not len(one):
        return one, np.zeros(len(counts) + 1, np.int64)
    padded = np.concatenate([one, np.zeros(size, np.uint64)])
    total, factor = padded[:len(one)].copy(), 1
    for k in range(1, size):
        factor = factor * int(_ODD) % (1 << 64)
        total += padded[k:k + len(one)] * np.uint64(factor)
    total = mix(total)
    for t in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = found.owners[t], found.owners[t + 1]
        total[a] = mix(np.array([sum(int(x) * pow(int(_ODD), k, 1 << 64) for k, x in enumerate(one[a:b]))
                                 % (1 << 64)], np.uint64) + np.uint64(b - a))[0]
    own = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(own)])
    keep = np.repeat(found.owners[:-1] - offsets[:-1], own) + np.arange(offsets[-1])
    return total[keep], offsets
