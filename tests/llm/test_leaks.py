"""Benchmark leaks against a comparison of all windows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

import orderlens.llm.leaks as L


def grams(words):
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def most_similar(text, item):
    words, own = (text or "").lower().split(), item.lower().split()
    sets = [grams(words[i:i + len(own)]) for i in range(max(1, len(words) - len(own) + 1))]
    return max((len(s & grams(own)) / len(s | grams(own)) for s in sets), default=0)


def test_leaks_equal_all_windows(spark, monkeypatch):
    monkeypatch.setattr(L, "PASS_CHARS", 9000)   # so that the benchmark takes several passes
    rng = random.Random(8)
    draw = lambda n: rng.choices([f"w{i}" for i in range(2000)], k=n)
    items = [draw(rng.randint(12, 70)) for _ in range(60)]
    rows = []
    for i in range(300):
        words = draw(rng.randint(0, 200))
        if i % 3 == 0:
            item = list(rng.choice(items))
            for _ in range(rng.choice((0, 0, 1, 2, 6))):
                item[rng.randrange(len(item))] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = item
        rows.append((i, " ".join(words), "clash"))
    rows += [(900, None, "x"), (901, "", "x"), (902, " ".join(draw(50_000) + items[0]), "x"), (None, " ".join(items[1]).upper(), "x")]
    bench = [(k, " ".join(item), 0) for k, item in enumerate(items)] + [(100, None, 0), (101, "w1 w2", 0), (102, "", 0), (0, " ".join(items[0]), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(bench, "item_id long, text string, doc_id int")
    got = {(r.doc_id, r.item_id): r.similarity for r in L.find_leaks(docs, benchmark).collect()}
    assert got[(902, 0)] == 1 and got[(None, 1)] == 1
    want = {(i, k) for i, text, _ in rows[:300] for k, item in enumerate(items) if most_similar(text, " ".join(item)) >= 0.8}
    assert {k for k in got if (k[0] or 900) < 900} == want
    kept = L.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, *_ in rows} - {i for i, _ in got}


def test_edited_copy_of_a_text_under_many_ids():
    item = [f"w{i}" for i in range(50)]
    copy = [*item[:25], "changed", *item[26:]]
    for ids in ([1], [1, 2], list(range(10))):
        found = list(L.Items(ids, [" ".join(item)] * len(ids)).leaks(pa.array([" ".join(["before"] + copy + ["after"])])))
        assert [leak.item for leak in found] == ids and all(leak.similarity >= 0.8 for leak in found)


def test_copies_of_repetitive_items():
    for k in range(20):
        item = [f"w{k}x{i}" for i in range(43)] + [f"again{k}"] * 25
        shorter = ["before", "it"] + item[:-4] + ["and", "after", "it", "more"]
        for text in (["x"] * 9 + item + ["y"] * 9, shorter):
            found = list(L.Items([k], [" ".join(item)]).leaks(pa.array([" ".join(text)])))
            assert [leak.item for leak in found] == [k] and found[0].similarity >= 0.8


def test_sums_over_distinct_shingles_of_windows():
    rng = np.random.default_rng(3)
    for width in (1, 4, 30):
        grams = rng.integers(0, 12, 30).astype(np.uint64)
        sums = np.concatenate([[0], np.cumsum(grams.astype(np.int64))])
        want = [np.unique(grams[s:s + width]).sum() for s in range(31 - width)]
        assert L._window_sums(sums, L._earlier(grams), width).tolist() == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert L.find_leaks(docs, none).count() == 0 and L.without_leaks(docs, none).count() == 1
    assert L.find_leaks(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
