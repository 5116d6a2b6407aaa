"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  Its result is
written as Parquet and read again, so a lost executor repeats at most a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablecheck.llm import near_duplicates, packing, quality, repeated_passages, toxicity
from tablecheck.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not score as toxic, by the labels in ``tables_dir``."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = toxicity.score_toxicity(docs, labels, toxicity.held_out_third(), "__toxicity")
    return scored.where(scored["__toxicity"] < toxicity.LIMIT).select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def strip_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier in the corpus."""
    return repeated_passages.strip_repeated_passages(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces, packed into sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", strip_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
