"""The draw towards a target against a plain version that spells out every feature."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from orderlens.llm.target_sampling import benchmark_like_documents, draw_like_target, joined_crc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(LOWER))
    grams = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return len(words), [zlib.crc32(g.encode()) % 10_000 for g in grams]


def _plain(docs: list, target: list) -> dict:
    """doc_id -> (n_features, weight, score, rank)."""
    own = {i: _features(text) for i, text in docs}
    source, aim = Counter(), Counter()
    for _, grams in own.values():
        source.update(grams)
    for text in target:
        aim.update(_features(text)[1])
    s_all, t_all, out = sum(source.values()), sum(aim.values()), {}
    for i, (n, grams) in own.items():
        gains = [math.floor(1000 * math.log((aim[g] + 1) * (s_all + 10_000) / ((source[g] + 1) * (t_all + 10_000)))) for g in grams]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    order = sorted((i for i in own if own[i][0] >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(order[:25 * len(order) // 100], 1):
        out[i][3] = rank
    return {i: tuple(row) for i, row in out.items()}


def _check(found: list, docs: list, target: list) -> None:
    assert len(found) == len(docs)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found} == _plain(docs, target)


def test_folder(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    _check(benchmark_like_documents(spark, folder).collect(), docs, target)


def test_odd_texts(spark):
    """Rows made up for the test: no words, one word, long words, letters outside ASCII."""
    texts = [None, "", " .,;", "One", "one two", "Ärger über Öl, 中文 ok " * 9, "x" * 70_000 + " y", "a b " * 3000, "t\x00u\x7fv"]
    docs = [(i, text) for i, text in enumerate(texts + texts[5:6] * 4)]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int")
    target = spark.createDataFrame([("one two three", 1), (None, 2)], "text string, doc_id int")
    _check(draw_like_target(frame, target).collect(), docs, ["one two three"])
    assert draw_like_target(frame.limit(0), target.limit(0)).count() == 0
    repeated = spark.createDataFrame([(1, "a " * 30)] * 4 + [(None, "b " * 30)] * 4, "doc_id long, text string")
    assert sorted(r.rank for r in draw_like_target(repeated, target).collect() if r.rank) == [1, 2]


def test_joined_crc():
    halves = [(b"", b"a"), (b"ab", b""), (b"word ", b"x" * 1000), ("für".encode(), b" 12")]
    first, second = (np.array([zlib.crc32(h[k]) for h in halves], np.uint32) for k in (0, 1))
    joined = joined_crc(first, second, np.array([len(b) for _, b in halves]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in halves]
