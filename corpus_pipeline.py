"""From raw documents to token files for training, in five stages.

    documents -> quality rules -> one of each group of near copies
              -> nothing from the benchmark -> sources mixed by weight -> token ids

Each stage works on all that the one before it kept.  All but the last return
the columns of the documents that they get.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pubsignal.llm import decontaminate, fertility, mixing, near_duplicates, token_files
from pubsignal.session import load_table, run_dir


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repeat themselves or split oddly into tokens."""
    return fertility.keep_good_texts(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each_group(docs)


def unseen_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the table ``benchmark``."""
    return decontaminate.remove_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mixed_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come to their target weights."""
    return mixing.mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files, and return where each document stands in them."""
    return token_files.token_layout(docs)


STAGES = [
    ("quality_rules", good_texts),
    ("near_duplicates", distinct_texts),
    ("decontamination", unseen_texts),
    ("source_mix", mixed_texts),
    ("token_files", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored before the next stage reads it."""
    folder, docs = run_dir(spark, "corpus"), load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
