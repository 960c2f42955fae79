"""Toxic texts: a classifier learned from confirmed toxic examples and unlabelled text.

The training risk follows non-negative positive-unlabelled learning. The unlabelled
texts count as clean, the share of toxic ones among them (the class prior) is taken
back out with the confirmed examples, and the difference is kept from going below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderlens.llm.words import NOT_ALPHANUMERIC, words
from orderlens.session import materialize

# Words fall into this many buckets by their hashes.
BUCKETS = 1 << 18
# Bounds of the training sample and of the words that the classifier looks at.
CONFIRMED, UNLABELLED, FEATURES = 4000, 12_000, 400
# A word is looked at if its share of confirmed texts is this many standard errors off its share of unlabelled ones.
LEAST_Z = 5.0
# Texts with at least this score are rejected.
THRESHOLD = 0.3


@dataclass
class Classifier:
    """Weights of the buckets that a text's words fall into; each bucket counts once a text."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        parts = [np.empty(0)]
        for _, found in words(texts, NOT_ALPHANUMERIC):
            bucket = (found.hashes() % np.uint64(BUCKETS)).astype(np.int64)
            hit = np.flatnonzero(self.weights[bucket])
            owner = np.searchsorted(found.owners, hit, "right") - 1
            once = np.unique(owner * BUCKETS + bucket[hit])
            z = np.bincount(once // BUCKETS, self.weights[once % BUCKETS], len(found.owners) - 1)
            parts.append(1 / (1 + np.exp(-np.clip(z + self.bias, -30, 30))))
        return np.concatenate(parts)


def fit(confirmed: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400) -> np.ndarray:
    """Weights, the bias last, that minimise the non-negative PU risk with the logistic loss."""
    p, u = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (confirmed, unlabelled))
    w = np.zeros(p.shape[1], np.float32)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    toxic = lambda x: 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    for step in range(1, steps + 1):
        tp, tu = toxic(p), toxic(u)
        # Loss of calling a text clean: log(1 + exp(z)), in a form that large z can't overflow; its slope is the toxic probability.
        clean_risk = np.logaddexp(0, u @ w).mean() - prior * np.logaddexp(0, p @ w).mean()
        clean_slope = u.T @ tu / len(u) - prior * (p.T @ tp) / len(p)
        slope = prior * (p.T @ (tp - 1)) / len(p) + clean_slope if clean_risk >= 0 else -clean_slope
        slope[:-1] += 1e-4 * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        w -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return w


def held_out() -> F.Column:
    """Documents whose labels are kept for evaluation, a quarter by the checksum of their ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _buckets(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = []
            for _, found in words(batch.column(1), NOT_ALPHANUMERIC):
                bucket = (found.hashes() % np.uint64(BUCKETS)).astype(np.int32)
                own += [np.unique(bucket[a:b]) for a, b in zip(found.owners[:-1], found.owners[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.list_(pa.int32()))], ["doc_id", "buckets"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, buckets array<int>"))


def learn(docs: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier from ``labels`` (doc_id, toxic) outside the held-out quarter.

    It reads at most CONFIRMED toxic texts, and UNLABELLED others without their labels,
    both chosen by hash. The prior is the toxic share of all labels outside the quarter.
    Without any toxic example every text scores the prior.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out())
    known = materialize(known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic")), "known")
    prior = min(max(known.agg(F.avg("toxic")).first()[0] or 0.0, 0.001), 0.5)
    by_hash = lambda df, n, seed: df.orderBy(F.xxhash64("doc_id", F.lit(seed))).limit(n).select("doc_id")
    picked = materialize(by_hash(known.where("toxic = 1"), CONFIRMED, 1).withColumn("confirmed", F.lit(True))
                         .union(by_hash(known, UNLABELLED, 2).withColumn("confirmed", F.lit(False))), "picked")
    texts = docs.join(F.broadcast(picked.select("doc_id").distinct()), "doc_id", "left_semi")
    seen = materialize(_buckets(texts).join(F.broadcast(picked), "doc_id").select("confirmed", "buckets"), "buckets")
    sizes = {r.confirmed: r.n for r in seen.groupBy("confirmed").agg(F.count(F.lit(1)).alias("n")).collect()}
    weights, n_p, n_u = np.zeros(BUCKETS), sizes.get(True, 0), sizes.get(False, 0)
    if not n_p or not n_u:
        return Classifier(weights, float(np.log(prior / (1 - prior))))
    share = lambda flag, n: F.count_if(F.col("confirmed") == flag) / n
    both = (F.col("p") * n_p + F.col("u") * n_u + 1) / (n_p + n_u + 2)
    z = F.abs(F.col("p") - F.col("u")) / F.sqrt(both * (1 - both) * (1 / n_p + 1 / n_u))
    chosen = [r.bucket for r in seen.select("confirmed", F.explode("buckets").alias("bucket")).groupBy("bucket")
              .agg(share(True, n_p).alias("p"), share(False, n_u).alias("u")).withColumn("z", z).where(F.col("z") >= LEAST_Z)
              .orderBy(F.desc("z"), "bucket").limit(FEATURES).select("bucket").collect()]
    column = {b: k for k, b in enumerate(chosen)}
    rows = seen.select("confirmed", F.array_intersect("buckets", F.array(*map(F.lit, chosen)).cast("array<int>")).alias("own")).collect()
    x = {flag: np.zeros((n, len(chosen)), np.float32) for flag, n in ((True, n_p), (False, n_u))}
    at = {True: 0, False: 0}
    for flag, own in rows:
        x[flag][at[flag], [column[b] for b in own]] = 1
        at[flag] += 1
    w = fit(x[True], x[False], prior)
    weights[chosen] = w[:-1]
    return Classifier(weights, float(w[-1]))


def toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """(doc_id, score) of every row of ``docs``, 0 to 1. Null and empty texts score as texts without known words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, score double"))


def without_toxic(docs: DataFrame, model: Classifier) -> DataFrame:
    """The rows of ``docs`` whose texts score below THRESHOLD, unchanged."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(at)) < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def toxicity_report(spark, folder: str) -> DataFrame:
    """Toxicity of all documents by a classifier learned from the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
