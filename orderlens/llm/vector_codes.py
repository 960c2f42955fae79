"""Short codes for embeddings: parts of whole numbers, each named by its nearest codebook entry.

Components are whole numbers, and a dimension has few distinct ones. So for every
dimension the squared differences of its distinct numbers to all entries are tabulated
once; a part's distances are rows gathered from those tables and added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderlens.session import materialize

# A component x is kept as floor(SCALE * x).
SCALE = 1024

# Components beyond this are cut to it, so that sums of squares stay whole 64-bit numbers.
LARGEST = 1 << 26

# Vectors whose distances are held at once.
ROWS = 2048


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the entry nearest to each row of ``parts``; ties go to the lower index."""
    index, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    if not len(parts) or not parts.shape[1]:
        return index, error
    span = int(max(parts.max(), entries.max()) - min(parts.min(), entries.min()))
    kind = np.int32 if parts.shape[1] * span ** 2 < 1 << 31 else np.int64
    tables, codes = [], []
    for numbers, own in zip(parts.T, entries.T):
        distinct, code = np.unique(numbers, return_inverse=True)
        tables.append(((distinct[:, None] - own[None, :]) ** 2).astype(kind))
        codes.append(code)
    for a in range(0, len(parts), ROWS):
        apart = tables[0][codes[0][a:a + ROWS]]
        for table, code in zip(tables[1:], codes[1:]):
            apart += table[code[a:a + ROWS]]
        best = apart.argmin(axis=1)
        index[a:a + ROWS], error[a:a + ROWS] = best, apart[np.arange(len(best)), best]
    return index, error


def _assign(column: pa.Array, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vectors as parts, index per part, squared distance summed over parts)."""
    parts, _, width = books.shape
    vectors = column.flatten().to_numpy().reshape(len(column), parts, width)
    found = [nearest(vectors[:, p], books[p]) for p in range(parts)]
    return vectors, np.stack([f[0] for f in found], axis=1), sum(f[1] for f in found)


def _totals(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Per part and entry, the componentwise sum of the parts nearest to it, then their number."""
    parts, size, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            own, index, _ = _assign(batch.column(0), books)
            for p in range(parts):
                order = np.argsort(index[:, p], kind="stable")
                used, first = np.unique(index[order, p], return_index=True)
                if len(used):
                    total[p, used, :width] += np.add.reduceat(own[order, p], first, axis=0)
                    total[p, used, width] += np.diff(np.append(first, len(order)))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total.ravel()[slots])], ["slot", "total"])

    # One row per component of the codebooks: their size bounds what comes to the driver.
    sums = vectors.select("numbers").mapInArrow(run, "slot long, total long").groupBy("slot").agg(F.sum("total")).collect()
    out = np.zeros(parts * size * (width + 1), np.int64)
    for slot, total in sums:
        out[slot] = total
    return out.reshape(parts, size, width + 1)


def whole_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """(vec_id, label, numbers) of vectors that are not null and hold no null or non-finite component.

    Vectors shorter than the longest, and a length that ``parts`` doesn't divide, are filled up with zeros.
    """
    usable = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    length = -(-longest // parts) * parts
    number = lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("long")
    filled = F.concat(F.transform("embedding", number),
                      F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("embedding")))
    return usable.select("vec_id", "label", filled.alias("numbers"))


def learn_books(vectors: DataFrame, parts: int, size: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, position), from the vectors of the smallest ids, moved to their parts' means each round."""
    first = [r.numbers for r in vectors.orderBy(F.asc_nulls_last("vec_id"), "numbers").limit(size).select("numbers").collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        total = _totals(vectors, books)
        count = total[:, :, -1:]
        books = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)
    return books


def compress_vectors(vectors: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4) -> DataFrame:
    """(vec_id, label, code, error, codebooks_sha256) per vector that has a code.

    ``code`` holds two hex digits per part, the index of its nearest entry; ``error`` is the
    squared distance to the entries, in whole numbers. Null vectors and those with a null or
    non-finite component are left out. Repeated rows and ids are coded row by row, a table
    without usable vectors gives no rows. Other columns are ignored.
    """
    if size > 256:
        raise ValueError("an entry's index must fit two hex digits")
    whole = materialize(whole_vectors(vectors, parts), "vectors")
    books = learn_books(whole, parts, size, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    label = whole.schema["label"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, index, error = _assign(batch.column(2), books)
            codes = [row.tobytes().hex() for row in index.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(codes, pa.string()), pa.array(error)],
                                             ["vec_id", "label", "code", "error"])

    return (whole.mapInArrow(run, f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, label {label}, code string, error long")
            .withColumn("codebooks_sha256", F.lit(digest)))


def embedding_codes(spark, folder: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of all that share its label."""
    codes = materialize(compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")), "codes")
    totals = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (codes.join(totals, F.col("label").eqNullSafe(F.col("same")), "left")
            .select("vec_id", "code", "error", "label_error", "codebooks_sha256"))
