"""A training corpus from raw documents: clean, deduplicated, free of benchmarks, mixed and tokenised.

Each stage takes (spark, docs, folder), works on all rows that the stage before has kept and
returns a DataFrame. All but the last return the columns of ``documents``. ``folder`` holds
the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import leaks, mixing, ngram_join, token_files, toxicity
from orderlens.session import materialize, shared_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose texts don't score as toxic."""
    model = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a mix of the sources takes them."""
    return mixing.mix_documents(docs)


def write_token_file(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place, length and checksum of each document in a new token file under the shared folder."""
    path = f"{shared_dir(spark)}/tokens/{uuid.uuid4().hex}"
    token_files.write_tokens(docs, path, token_files.tokenizer_file())
    return token_files.read_tokens(spark, path, with_ids=False)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_file", write_token_file),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage is written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
