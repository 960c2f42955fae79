"""Token files: documents as grammar-compressed token ids, in document order, readable at any document.

A file is a Parquet table with one row per shard of documents. A shard holds its
documents' ids and offsets, its own Re-Pair rules with the length of each rule's
expansion, and the compressed symbols. A document is decoded from its slice of
symbols and the rules alone.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orderlens.llm.grammar import Grammar, compress, symbol_type
from orderlens.llm.tokens import shared_encoder
from orderlens.session import shared_dir

# A shard ends with the document that brings it to this many ids.
SHARD_IDS = 1 << 19

# Closes every document.
END_ID = 2

SHARD = pa.schema([("part", pa.int64()), ("first", pa.int64()), ("n_ids", pa.int64()), ("base", pa.int64()),
                   ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
                   ("left", pa.binary()), ("right", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])
SHARD_COLUMNS = ("part long, first long, n_ids long, base long, doc_ids array<long>, offsets array<long>, starts array<long>, "
                 "left binary, right binary, lengths binary, symbols binary")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _shard(part: int, first: int, doc_ids: list, ids: list[np.ndarray], lengths: list[np.ndarray], base: int) -> pa.RecordBatch:
    starts = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
    grammar, symbols, offsets = compress(np.concatenate(ids), starts, base)
    row = [part, first, int(starts[-1]), base, doc_ids, offsets, starts, grammar.left.tobytes(), grammar.right.tobytes(),
           grammar.lengths.tobytes(), symbols.tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, SHARD)], schema=SHARD)


def _with_end(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.insert(ids, offsets[1:], END_ID)


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write the ids of all texts, each closed by END_ID, to a new token file.

    Documents lie in ascending doc_id order, those without an id first, ties in the
    order of their texts' hashes. A null or empty text is END_ID alone. Repeated
    rows are written as often as they come. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        part, first, size = TaskContext.get().partitionId(), 0, 0
        doc_ids, ids, lengths = [], [], []
        for batch in batches:
            names, at = batch.column(0).to_pylist(), 0
            for new, offsets in encoder.encode(batch.column(1)):
                doc_ids += names[at:at + len(offsets) - 1]
                at += len(offsets) - 1
                ids.append(_with_end(new, offsets))
                lengths.append(np.diff(offsets) + 1)
                size += len(ids[-1])
                if size >= SHARD_IDS:
                    yield _shard(part, first, doc_ids, ids, lengths, encoder.size)
                    first, size, doc_ids, ids, lengths = first + size, 0, [], [], []
        if doc_ids:
            yield _shard(part, first, doc_ids, ids, lengths, encoder.size)

    order = F.xxhash64("text")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange("doc_id", order).sortWithinPartitions("doc_id", order)
     .mapInArrow(run, SHARD_COLUMNS).write.parquet(path))


class Shard:
    """One row of a token file; decodes any of its documents."""

    def __init__(self, row: dict):
        lengths = np.frombuffer(row["lengths"], np.int64)
        kind = symbol_type(row["base"] + len(lengths))
        self.grammar = Grammar(row["base"], np.frombuffer(row["left"], kind), np.frombuffer(row["right"], kind), lengths)
        self.symbols = np.frombuffer(row["symbols"], kind)
        self.offsets = row["offsets"]

    def ids(self, first: int, end: int) -> np.ndarray:
        """Ids of the documents first to end - 1 in a row."""
        return self.grammar.expand(self.symbols[self.offsets[first]:self.offsets[end]])


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Per document of a token file: doc_id, start (ids before it), n_tokens, ids_crc32 and, if wanted, its ids.

    ids_crc32 is the checksum of the ids as little-endian unsigned 32-bit integers.
    """
    fields = "part long, doc_id long, at long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, starts, n = Shard(row), np.array(row["starts"]), len(row["doc_ids"])
                ids = shard.ids(0, n).astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1], starts[1:])]
                columns = [pa.array(np.full(n, row["part"])), pa.array(row["doc_ids"], pa.int64()),
                           pa.array(row["first"] + starts[:-1]), pa.array(np.diff(starts)), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in fields.split(", ")])

    shards = spark.read.schema(SHARD_COLUMNS).parquet(path)
    # Parts are as many as the tasks that wrote the file, so their totals are few rows.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    found = shards.mapInArrow(run, fields).join(F.broadcast(before), "part")
    return found.select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def token_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in a token file of all documents, read back from it."""
    path = f"{shared_dir(spark)}/tokens/{uuid.uuid4().hex}"
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_file())
    return read_tokens(spark, path, with_ids=False)
