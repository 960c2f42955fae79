"""Benchmark passages in documents: SimHash windows, Hamming tables, exact similarity.

Only places whose word shingles occur in some benchmark item can resemble one. There,
windows of each item's own size get a fingerprint. Fingerprints of 128 bits are cut
into 16 blocks; two that differ in at most 31 bits differ in at most one bit of some
block, so a table per block of all values that close finds every item within the
radius. The items found are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderlens.llm.words import NOT_ALPHANUMERIC, mix, shingles, words

SIZE, SIMILARITY = 5, 0.8
BLOCKS, RADIUS = 16, 31
# Benchmark text held by a task at once; a larger benchmark is searched in several passes.
PASS_CHARS = 2_000_000

_FILTER = 1 << 20

# Weight of a shingle that at most one item has.
UNIT = 1024.0


def _signs(grams: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of 128 bits per shingle."""
    halves = np.stack([mix(grams), mix(grams + np.uint64(0x5851F42D4C957F2D))], axis=1)
    return np.unpackbits(halves.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def _earlier(grams: np.ndarray) -> np.ndarray:
    """For each shingle, the last place before it that has the same one, or -1."""
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    before = np.full(len(grams), -1)
    before[order[1:][same]] = order[:-1][same]
    return before


def _window_sums(sums: np.ndarray, before: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` shingles, the sum over its distinct ones. ``sums``: running sums of the values, from 0."""
    out = sums[width:] - sums[:-width]
    again = np.flatnonzero((before >= 0) & (np.arange(len(before)) - before < width))
    if len(again):
        # A repeat doesn't count in the windows that also hold the place before it.
        values = sums[again + 1] - sums[again]
        change = np.zeros((len(before) + width, *sums.shape[1:]))
        change[again] += values
        change[before[again] + width] -= values
        out = out - np.cumsum(change, axis=0)[width - 1:len(before)]
    return out


@dataclass
class Leak:
    text: int          # index in the batch
    item: int
    start: int         # first word of the window
    n_words: int
    similarity: float


class Items:
    """Benchmark items, ready to be looked for. Items with fewer than SIZE words are never found: they are in any text."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.sets, self.sizes = [], [], []
        at = 0
        for _, found in words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC):
            grams, own = shingles(found, SIZE)
            for a, b, n in zip(own[:-1], own[1:], np.diff(found.owners)):
                if n >= SIZE:
                    self.ids.append(ids[at])
                    self.sets.append(np.unique(grams[a:b]))
                    self.sizes.append(int(b - a))
                at += 1
        self.known, items = np.unique(np.concatenate([np.empty(0, np.uint64), *self.sets]), return_counts=True)
        # A shingle of many items says less about each. Whole numbers keep sums exact in any order.
        self.weights = np.round(UNIT / np.sqrt(items))
        self.maybe = np.zeros(_FILTER, bool)
        self.maybe[self.known % np.uint64(_FILTER)] = True
        # Each item has a fingerprint with equal weights and one with its shingles' own.
        prints = [np.packbits((_signs(s) * weight[:, None]).sum(axis=0) > 0) for s in self.sets for weight in (np.ones(len(s)), self.weight(s))]
        self.by_size = {size: np.flatnonzero(np.array(self.sizes) == size).repeat(2) for size in set(self.sizes)}
        self.prints = {size: np.stack([prints[2 * i + k % 2] for k, i in enumerate(own)]) for size, own in self.by_size.items()}

    @cached_property
    def tables(self) -> dict[int, np.ndarray]:
        """By size: for each block and each value of it, which items of that size differ in at most one bit. Made where it is used."""
        values = np.arange(256, dtype=np.uint8)[None, :, None]
        return {size: np.bitwise_count(own.T[:, None, :] ^ values) <= 1 for size, own in self.prints.items()}

    def weight(self, grams: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)
        return np.where(self.known[at] == grams, self.weights[at], UNIT)

    def places(self, grams: np.ndarray) -> np.ndarray:
        """Positions of shingles that some item has."""
        hit = np.flatnonzero(self.maybe[grams % np.uint64(_FILTER)])
        at = np.minimum(np.searchsorted(self.known, grams[hit]), len(self.known) - 1)
        return hit[self.known[at] == grams[hit]]

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Shared shingles over all, by number or by weight, whichever is more."""
        both = np.union1d(self.sets[item], window)
        shared = np.intersect1d(self.sets[item], window, assume_unique=False)
        return max(len(shared) / len(both), float(self.weight(shared).sum() / self.weight(both).sum()))

    def search(self, grams: np.ndarray, hits: np.ndarray) -> dict[int, tuple[float, int]]:
        """item -> (similarity, start) of the window with the nearest fingerprint that is similar enough."""
        found: dict[int, tuple[float, int]] = {}
        longest = max(self.sizes)
        # Windows reach over gaps shorter than themselves; farther hits are searched apart.
        for zone in np.split(hits, np.flatnonzero(np.diff(hits) > longest) + 1):
            begin, end = max(0, zone[0] - longest), min(len(grams), zone[-1] + longest)
            part = grams[begin:end]
            signs, weight, before = _signs(part), self.weight(part), _earlier(part)
            sums = [np.zeros((len(part) + 1, BLOCKS * 8)) for _ in range(1 + (weight < UNIT).any())]
            for own, factor in zip(sums, (1, weight[:, None])):
                np.cumsum(signs * factor, axis=0, out=own[1:])
            places = np.arange(len(part) + 1)
            counted = np.searchsorted(zone, places + begin)
            for size, items in self.by_size.items():
                width = min(size, len(part))
                # Shingles of no item weigh the most, so at least this share of a similar window's are known.
                starts = np.flatnonzero(_window_sums(counted, before, width) >= SIMILARITY * _window_sums(places, before, width) - 1e-6)
                if not len(starts):
                    continue
                prints = np.concatenate([np.packbits(_window_sums(own, before, width)[starts] > 0, axis=1) for own in sums])
                starts = np.tile(starts, len(sums))
                met = np.logical_or.reduce([table[prints[:, b]] for b, table in enumerate(self.tables[size])])
                window, item = np.nonzero(met)
                apart = np.bitwise_count(prints[window] ^ self.prints[size][item]).sum(axis=1)
                for k in np.argsort(apart, kind="stable")[:np.count_nonzero(apart <= RADIUS)].tolist():
                    name, start = int(items[item[k]]), int(starts[window[k]])
                    if name not in found and (similar := self.similarity(name, part[start:start + width])) >= SIMILARITY:
                        found[name] = (similar, begin + start)
        return found

    def leaks(self, texts: pa.Array) -> Iterator[Leak]:
        for first, found in words(texts, NOT_ALPHANUMERIC) if self.ids else ():
            grams, own = shingles(found, SIZE)
            hits = self.places(grams)
            cuts = np.searchsorted(hits, own)
            for t in np.flatnonzero(cuts[1:] > cuts[:-1]):
                a, b = own[t], own[t + 1]
                for item, (similar, start) in sorted(self.search(grams[a:b], hits[cuts[t]:cuts[t + 1]] - a).items()):
                    yield Leak(first + int(t), self.ids[item], int(start), self.sizes[item] + SIZE - 1, similar)


def _passes(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in parts of about PASS_CHARS characters, chosen by hash."""
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    parts = (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS + 1
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().orderBy("item_id", "text").collect()
        yield Items([r[0] for r in own], [r[1] for r in own])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item it holds: doc_id, item_id, start_word, n_words, similarity.

    A window of the item's size is a leak at a Jaccard similarity of 0.8 or more on
    five-word shingles, plain or weighted; the window with the nearest fingerprint is returned. Words are runs of letters and
    digits, A-Z lower-cased. Null and empty texts hold nothing, null items are not looked for.
    """
    columns = ["doc_id", "item_id", "start_word", "n_words", "similarity"]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def search(items: Items) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(items.leaks(batch.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([r.text for r in rows], pa.int64())), pa.array([r.item for r in rows], pa.int64()),
                     pa.array([r.start for r in rows], pa.int64()), pa.array([r.n_words for r in rows], pa.int64()),
                     pa.array([r.similarity for r in rows], pa.float64())], columns)

        return texts.mapInArrow(run, "doc_id long, item_id long, start_word long, n_words long, similarity double")

    found = None
    for items in _passes(benchmark):
        found = search(items) if found is None else found.union(search(items))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, unchanged."""
    at, schema = docs.columns.index("text"), docs.schema

    def keep(rows: DataFrame, items: Items) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[leak.text for leak in items.leaks(batch.column(at))]] = False
                yield batch.filter(pa.array(clean))

        return rows.mapInArrow(run, schema)

    for items in _passes(benchmark):
        docs = keep(docs, items)
    return docs


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """All benchmark items found in any document."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
