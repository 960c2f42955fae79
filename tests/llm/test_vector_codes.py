"""Vector codes against a plain version without tables."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from orderlens.llm.vector_codes import compress_vectors, embedding_codes, nearest


def _plain(rows: list, parts: int, size: int, rounds: int) -> tuple[dict, str]:
    """(vec_id -> (code, error), digest of the codebooks), part by part and vector by vector."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:size]] for p in range(parts)]

    def best(part: list, book: list) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            near = {i: best(cut[i][p], book)[1] for i in cut}
            new = []
            for k, entry in enumerate(book):
                own = [cut[i][p] for i in cut if near[i] == k]
                new.append([sum(x) // len(own) for x in zip(*own)] if own else entry)
            books[p] = new
    out = {}
    for i in cut:
        found = [best(cut[i][p], books[p]) for p in range(parts)]
        out[i] = "".join(f"{k:02x}" for _, k in found), sum(e for e, _ in found)
    flat = ",".join(str(x) for book in books for entry in book for x in entry)
    return out, hashlib.sha256(flat.encode()).hexdigest()


def test_equals_a_plain_version(spark):
    random = np.random.default_rng(3)
    rows = [(i, [float(x) for x in random.normal(size=8).round(2)]) for i in range(120)]
    rows += [(200 + i, rows[i][1]) for i in range(30)]             # copies tie everywhere
    rows += [(500, None), (501, [None] + [0.0] * 7), (502, [math.nan] * 8), (503, [math.inf] * 8), (504, [0.0] * 8)]
    vectors = spark.createDataFrame([(i, v, i % 3 or None, "x") for i, v in rows],
                                    "vec_id long, embedding array<double>, label int, code string")
    expected, digest = _plain(rows, 4, 16, 4)
    found = compress_vectors(vectors, size=16).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == expected
    assert {r.codebooks_sha256 for r in found} == {digest}


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert compress_vectors(spark.createDataFrame([], schema)).count() == 0
    assert compress_vectors(spark.createDataFrame([(1, None, 1)], schema)).count() == 0
    rows = [(1, [1.0, 2.0], None), (1, [1.0, 2.0], None), (2, [], 1), (None, [1e30] * 5, 1), (3, [-1e30] * 5, 1)]
    found = compress_vectors(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 5 and all(r.error == 0 for r in found)


def test_large_numbers_stay_exact():
    parts = np.array([[1 << 26, -(1 << 26)]])
    assert nearest(parts, -parts)[1].tolist() == [2 * (1 << 27) ** 2]


def test_folder(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    expected, digest = _plain([(r.vec_id, r.embedding) for r in rows], 4, 256, 4)
    found = embedding_codes(spark, folder).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == expected
    assert {r.codebooks_sha256 for r in found} == {digest}
    labels, sums = {r.vec_id: r.label for r in rows}, {}
    for i, (_, error) in expected.items():
        sums[labels[i]] = sums.get(labels[i], 0) + error
    assert all(r.label_error == sums[labels[r.vec_id]] for r in found)
