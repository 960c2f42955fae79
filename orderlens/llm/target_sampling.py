"""Draw the documents whose words look most like a target's, with chance (importance resampling).

The features of a text are its words and word pairs, hashed by CRC into buckets. The
distinct words of a slice of texts, each between two blanks, form an Aho-Corasick
automaton and carry their CRC and length. One scan of the slice emits these payloads in
order, and a pair's CRC is composed of its neighbours' payloads: no pair is ever spelled out.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderlens.llm.words import NOT_ALPHANUMERIC
from orderlens.operators.ranking import ordered_rank
from orderlens.session import materialize

# Texts of so many bytes share an automaton; a longer text has one of its own and is never cut.
SCAN_BYTES = 1 << 22

# Lower-cases A-Z and turns separators into blanks, byte by byte.
_PLAIN = bytes(0x20 if NOT_ALPHANUMERIC[b + 32 * (0x41 <= b <= 0x5A)] else b + 32 * (0x41 <= b <= 0x5A) for b in range(256))

_ALL = 0xFFFFFFFF


@lru_cache(maxsize=1024)
def _followed(length: int) -> np.ndarray:
    """Per byte of a CRC, how it changes when ``length`` more bytes follow; the parts are put together by xor."""
    zeros = bytes(length)
    table = np.zeros((4, 256), np.uint32)
    for bit in range(32):
        byte, low = divmod(bit, 8)
        table[byte, 1 << low:2 << low] = table[byte, :1 << low] ^ np.uint32(zlib.crc32(zeros, 1 << bit ^ _ALL) ^ _ALL)
    return table


def joined_crc(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRCs of joined strings, from those of their two halves and the lengths of the second ones."""
    out = second.copy()
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:]):
        own = order[a:b]
        table, crc = _followed(int(lengths[own[0]])), first[own]
        for byte in range(4):
            out[own] ^= table[byte][crc >> np.uint32(8 * byte) & np.uint32(255)]
    return out


def _slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > SCAN_BYTES:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def _scan(texts: list[bytes], buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(number of words, buckets of all words and word pairs) per text."""
    plain = [b" " + text.translate(_PLAIN) + b" " for text in texts]
    ends = np.cumsum([len(text) for text in plain])
    # One character per byte, so places in the automaton are places in the bytes.
    whole = b"".join(plain).decode("latin-1")
    distinct = set(whole.split(" "))
    distinct.discard("")
    if not distinct:
        yield from ((0, np.empty(0, np.int64)) for _ in texts)
        return
    words = ahocorasick.Automaton()
    for word in distinct:
        words.add_word(f" {word} ", len(word) << 32 | zlib.crc32(word.encode("latin-1")))
    words.make_automaton()
    found = np.fromiter(chain.from_iterable(words.iter(whole)), np.int64).reshape(-1, 2)
    crc, length = (found[:, 1] & _ALL).astype(np.uint32), found[:, 1] >> 32
    blank = joined_crc(crc, np.full(len(crc), zlib.crc32(b" "), np.uint32), np.ones(len(crc), np.int64))
    pairs = joined_crc(blank[:-1], crc[1:], length[1:]) % np.uint32(buckets)
    single = crc % np.uint32(buckets)
    cuts = np.concatenate([[0], np.searchsorted(found[:, 0], ends)])
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        yield b - a, np.concatenate([single[a:b], pairs[a:max(a, b - 1)]])


def text_buckets(texts: DataFrame, buckets: int, *columns: str) -> DataFrame:
    """``columns`` of ``texts``, with n_words and the buckets of all its features as 32-bit numbers."""
    chosen = texts.select(*columns, F.col("text").cast("binary").alias("_text"))
    fields = [f"{c} {chosen.schema[c].dataType.simpleString()}" for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [one for part in _slices([t or b"" for t in batch.column(len(columns)).to_pylist()])
                     for one in _scan(part, buckets)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([n for n, _ in found], pa.int64()),
                 pa.array([b.astype("<u4").tobytes() for _, b in found], pa.binary())], [*columns, "n_words", "buckets"])

    return chosen.mapInArrow(run, ", ".join([*fields, "n_words long", "buckets binary"]))


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """Features per bucket over all rows of ``text_buckets``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in batch.column(0):
                total += np.bincount(np.frombuffer(own.as_py(), "<u4"), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    # The number of buckets bounds what comes to the driver.
    for bucket, n in texts.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much likelier the target has it, rounded down; every bucket counts once more."""
    all_source, all_target, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
                     buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Per document: doc_id, n_features, weight (mean gain of its features), score and rank.

    ``percent`` of the documents with ``least_words`` words are drawn by the highest scores: the
    weight plus Gumbel noise made of the seed and doc_id, so reruns agree. Ties go to the smaller
    doc_id. ``rank`` is null for documents that are not drawn. A null or empty text has no
    features and weighs 0. Rows without doc_id share one noise value and rank last among
    ties; repeated rows are documents of their own. Other columns are ignored.
    """
    found = materialize(text_buckets(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), buckets, "doc_id"), "buckets")
    gains = bucket_gains(bucket_counts(found, buckets), bucket_counts(text_buckets(target, buckets), buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [gains[np.frombuffer(b.as_py(), "<u4")] for b in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([len(g) for g in own], pa.int64()),
                 pa.array([int(g.sum()) // len(g) if len(g) else 0 for g in own], pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])

    weighed = found.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8),
                   16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    scored = weighed.withColumn("score", F.col("weight") + gumbel).withColumn("long_enough", F.col("n_words") >= least_words)
    ranked = ordered_rank(scored, [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features"),
                                   F.asc("weight")], name="place", dtype="long")
    eligible = found.where(F.col("n_words") >= least_words).count()
    drawn = F.col("long_enough") & (F.col("place") <= percent * eligible // 100)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("place")).alias("rank"))


def benchmark_like_documents(spark, folder: str) -> DataFrame:
    """All documents, with the quarter drawn for looking like benchmark texts."""
    return draw_like_target(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
