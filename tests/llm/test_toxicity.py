"""Toxicity on held-out texts. All texts are made up for the test."""

from __future__ import annotations

import random
import zlib

import numpy as np

from orderlens.llm.toxicity import fit, learn, toxicity, toxicity_report, without_toxic


def test_held_out_accuracy(spark, tmp_path):
    rng = random.Random(5)
    vocabulary, bad = [f"word{i}" for i in range(900)], ["grob", "fusk", "zorn", "mief"]
    rows, labels = [], []
    for i in range(1600):
        words, toxic = rng.choices(vocabulary, k=rng.randint(5, 120)), i % 8 == 0
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(bad)
        rows.append((i, " ".join(words), "clash"))
        labels.append((i, int(toxic and bool(set(words) & set(bad)))))
    rows += [(5000, None, "x"), (5001, "", "x"), (None, "grob fusk", "x"), (5002, "word1 " * 30_000, "x"), (5002, "word1", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, score string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = toxicity_report(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    truth = dict(labels)
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert held and all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in held)
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.98 * len(held)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    model = learn(docs, spark.read.parquet(f"{tmp_path}/labels.parquet"))
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.where("doc_id is null").count() == 0
    assert kept.where("doc_id >= 5000").count() == 4


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity(docs, model).first().score < 0.3 and toxicity(docs.limit(0), model).count() == 0


def test_long_texts_with_many_known_words_do_not_spoil_the_fit():
    rng = np.random.default_rng(3)
    toxic, clean = np.ones((200, 2000), np.float32), (rng.random((900, 2000)) < 0.01).astype(np.float32)
    w = fit(toxic, np.vstack([clean, toxic[:100]]), 0.1)
    assert (toxic @ w[:-1] + w[-1] > 0).all() and (clean @ w[:-1] + w[-1] < -1).mean() > 0.95
