"""From raw documents to training tokens, in stages.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``: a lost executor costs no more than
the running stage, and every stage works on exactly what its predecessor kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm import bpe, decontaminate, simhash, templates, toxicity
from medledger.llm.batches import free_name
from medledger.sources.storage import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below one half."""
    model = toxicity.learn(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    name = free_name(docs, "toxicity")
    return toxicity.score(docs, model, output=name).where(F.col(name)["score"] < 0.5).drop(name)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without lines that recur in other documents."""
    return _measured(templates.drop_recurring_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, distance=4, shingle_words=4)


def remove_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without passages of the benchmark."""
    return _measured(decontaminate.remove_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")))


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after texts have changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", remove_benchmark),
    ("bpe", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the folder's documents; the result of the last one."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        written = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, source_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
