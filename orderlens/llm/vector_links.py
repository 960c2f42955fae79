"""Near-duplicate embeddings: learned binary codes, Hamming tables, exact cosines.

Iterative quantisation turns the principal axes of a sample so that the signs of
the turned coordinates are balanced and close to the vectors. Each vector's code
is cut into blocks, one table per block. A vector stands in a table under its own block
and under the one with its least certain bit turned, so codes that differ in fewer bits than
there are blocks always meet, and most that differ in more. Vectors that meet are compared by cosine.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, FloatType

from orderlens.llm.components import components
from orderlens.llm.runs import runs
from orderlens.session import materialize

# Rotations are learned from this many vectors at most; every vector is indexed.
FIT_ROWS = 20_000
# A code has 64 bits in 4 tables: vectors at 0.98 differ in about 4 bits, copies with noise in 0 to 2.
BITS, TABLES = 64, 4
WIDTH = BITS // TABLES
# Vectors compared at once; a larger bucket is dealt over pairs of tiles.
TILE_ROWS = 1024


def learn_codes(sample: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """(centre, projection) whose signs are the code bits of a unit vector.

    Vectors of fewer components than bits get several rotations. A sample of no more vectors
    than components is too small to learn from and gives random directions.
    """
    length, rng = sample.shape[1], np.random.default_rng(7)
    if len(sample) <= length:
        return np.zeros(length), rng.normal(size=(length, BITS))
    centre = sample.mean(axis=0)
    _, _, axes = np.linalg.svd(np.cov(sample - centre, rowvar=False).reshape(length, -1))
    axes = axes[:BITS].T
    turned, turns = (sample - centre) @ axes, []
    for _ in range(-(-BITS // axes.shape[1])):
        rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(turned @ rotation > 0, 1.0, -1.0).T @ turned)
            rotation = (left @ right).T
        turns.append(axes @ rotation)
    return centre, np.hstack(turns)[:, :BITS]


def unit_vectors(flat: np.ndarray, length: int) -> np.ndarray:
    """Unit vectors in double precision of finite vectors in a row; zero vectors stay zero."""
    out = flat.reshape(-1, length).astype(float)
    # The greatest component is brought to 1 first, so that no square overflows or vanishes.
    for size in (lambda x: np.abs(x).max(axis=1), lambda x: np.sqrt((x * x).sum(axis=1))):
        norms = size(out)
        out /= np.where(norms > 0, norms, 1)[:, None]
    return out


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(">u8").astype(np.uint64).view(np.int64).ravel()


def code_pairs(units: np.ndarray, centre: np.ndarray, projection: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(code, the code with the least certain bit of each block turned) per vector."""
    values = (units - centre) @ projection
    bits = values > 0
    turned = bits.copy()
    unsure = np.abs(values).reshape(-1, TABLES, WIDTH).argmin(axis=2) + np.arange(TABLES) * WIDTH
    turned[np.arange(len(bits))[:, None], unsure] ^= True
    return _packed(bits), _packed(turned)


def _blocks(codes: np.ndarray) -> np.ndarray:
    """The block of each table, one column a table."""
    shifts = np.arange(BITS - WIDTH, -1, -WIDTH).astype(np.uint64)
    return (codes.view(np.uint64)[:, None] >> shifts) & np.uint64((1 << WIDTH) - 1)


def _met_before(own: np.ndarray, turned: np.ndarray, a: np.ndarray, b: np.ndarray, table: int, bits: int) -> np.ndarray:
    """Which pairs of the vectors ``a`` and ``b`` also meet in an earlier table, or in this one under a smaller block."""
    other = np.where(own[:, table] == bits, turned[:, table], own[:, table])
    met = (other[a][:, None] == other[b][None, :]) & (other[a] < bits)[:, None]
    for t in range(table):
        for left in (own, turned):
            for right in (own, turned):
                met |= left[a, t][:, None] == right[b, t][None, :]
    return met


def _tile_links(rows: pa.Table, at_least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per vector of a tile pair: id, linked vectors met here first, and one linked id of its component."""
    ids, counts, code, turned, side = (rows.column(k).to_numpy() for k in ("same", "copies", "code", "turned", "side"))
    table, bits, length = (rows.column(k)[0].as_py() for k in ("table", "bits", "length"))
    units = unit_vectors(rows.column("embedding").combine_chunks().flatten().to_numpy(), length)
    split = side[0] != 0
    a = np.flatnonzero(side == 1) if split else np.arange(len(ids))
    b = np.flatnonzero(side == 2) if split else a
    near = units[a] @ units[b].T >= at_least
    if not split:
        np.fill_diagonal(near, False)
    linked, lowest = np.zeros(len(ids), np.int64), np.arange(len(ids))
    if near.any():
        near &= ~_met_before(_blocks(code), _blocks(turned), a, b, table, bits)
        linked[a] = near @ counts[b]
        if split:
            linked[b] = counts[a] @ near
    while near.any():
        new = lowest.copy()
        new[a] = np.minimum(new[a], np.where(near, lowest[b][None, :], len(ids)).min(axis=1))
        new[b] = np.minimum(new[b], np.where(near, new[a][:, None], len(ids)).min(axis=0))
        if (new == lowest).all():
            break
        lowest = new
    return ids, linked, ids[lowest]


def vector_links(vectors: DataFrame, at_least: float = 0.98) -> DataFrame:
    """Per vector: vec_id, n_links, component_id, kept.

    Vectors link when their labels are equal and their cosine, in double precision, is
    ``at_least`` or more. n_links counts the other vectors linked directly, component_id
    is the smallest vec_id reachable, kept tells whether that is the vector itself. Vectors
    of different lengths never link. A vector that is null, empty, zero, or holds a null or non-finite
    component links with nothing; neither does one without a label. Repeated rows are
    vectors of their own. Other columns are ignored.
    """
    kind = "array<float>" if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast(kind).alias("embedding"))
    usable = rows.where("label is not null and size(embedding) > 0 and not exists(embedding, x -> x is null "
                        "or isnan(x) or abs(x) = double('infinity'))")
    # Copies are compared once; the group carries their number.
    groups = materialize(usable.groupBy(F.xxhash64("label", "embedding").alias("same"))
                         .agg(F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
                              F.first("embedding").alias("embedding")), "vectors")
    sample: dict[int, list] = defaultdict(list)
    for row in groups.orderBy("same").limit(FIT_ROWS).select("embedding").collect():
        sample[len(row.embedding)].append(row.embedding)
    learned = {n: learn_codes(unit_vectors(np.array(own), n)) for n, own in sample.items() if len(own) > n}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for n in np.unique(lengths).tolist():
                own = batch.take(pa.array(np.flatnonzero(lengths == n)))
                units = unit_vectors(own.column("embedding").flatten().to_numpy(), n)
                codes = code_pairs(units, *(learned.get(n) or learn_codes(np.empty((0, n)))))
                out = pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, codes)], [*own.schema.names, "code", "turned"])
                yield out.filter(pa.array(units.any(axis=1)))

    coded = materialize(groups.select("same", "copies", "label", F.size("embedding").alias("length"), "embedding")
                        .mapInArrow(encode, f"same long, copies long, label string, length int, embedding {kind}, code long, turned long"), "codes")
    key = lambda code, t: F.struct(F.lit(t).alias("table"), F.expr(f"shiftrightunsigned({code}, {BITS - (t + 1) * WIDTH}) & {(1 << WIDTH) - 1}L").alias("bits"))
    keys = (coded.select("same", "label", "length", F.explode(F.array(*[key(code, t) for t in range(TABLES) for code in ("code", "turned")])).alias("key"))
            .select("same", "label", "length", "key.*"))
    bucket = ["label", "length", "table", "bits"]
    sizes = (keys.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .withColumn("tiles", F.ceil(F.col("n") / TILE_ROWS)))
    dealt = keys.join(sizes, bucket).withColumn("tile", F.pmod(F.xxhash64("same"), "tiles"))
    # Each pair of tiles meets once. side: 0 for a tile with itself, else 1 and 2.
    dealt = (dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .select("same", "table", "bits", F.expr("case when tile = other then 0 when tile < other then 1 else 2 end").alias("side"),
                     F.xxhash64(*bucket, F.least("tile", "other"), F.greatest("tile", "other")).alias("bucket")))
    met = dealt.join(coded.select("same", "copies", "length", "code", "turned", "embedding"), "same")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "bucket"):
            if rows.num_rows > 1:
                ids, linked, lowest = _tile_links(rows, at_least)
                hit = linked > 0
                yield pa.RecordBatch.from_arrays([pa.array(x[hit]) for x in (ids, linked, lowest)], ["a", "linked", "b"])

    found = materialize(met.repartition("bucket").sortWithinPartitions("bucket")
                        .select("bucket", "same", "copies", "length", "code", "turned", "table", "bits", "side", "embedding")
                        .mapInArrow(compare, "a long, linked long, b long"), "links")
    linked = found.groupBy(F.col("a").alias("same")).agg(F.sum("linked").alias("linked"))
    grouped = components(found.select("a", "b")).withColumnRenamed("node", "same")

    marked = materialize(
        rows.withColumn("same", F.when(F.col("label").isNotNull(), F.xxhash64("label", "embedding")))
        .join(coded.select("same", "copies"), "same", "left").join(linked, "same", "left").join(grouped, "same", "left")
        .select("vec_id", F.when(F.col("copies").isNotNull(), F.coalesce("component", "same")).alias("component"),
                F.coalesce(F.col("copies") - 1 + F.coalesce("linked", F.lit(0)), F.lit(0)).cast("long").alias("n_links")), "marked")
    names = marked.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("lowest"))
    component = F.coalesce("lowest", "vec_id")
    return (marked.join(names, "component", "left")
            .select("vec_id", "n_links", component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")))


def embedding_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.98."""
    return vector_links(spark.read.parquet(f"{folder}/embeddings.parquet"))
