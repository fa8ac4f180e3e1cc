"""Corpus preparation from raw documents to token ids, as a list of stages.

Every stage takes ``(spark, docs, tables_dir)`` and returns a table; all but the last return the
columns of ``documents``. Each result is written as Parquet and read again as the next stage's input,
so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import byte_pairs, exact_copies, mixing, near_copies, text_rules
from carelake.llm.tables import written
from carelake.sources.tables import read_source


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose rule statistics pass."""
    return text_rules.keep_good(docs, read_source(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return near_copies.keep_one_of_each(docs, size=5, percent=80)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, those of small languages partly repeated, to smoothed token shares."""
    return mixing.mix(docs, docs.select("doc_id", F.col("lang").alias("label")), least=1.0)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    return byte_pairs.encode(docs, byte_pairs.read_ranks(spark), keep_ids=True)


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("language mix", mix_languages),
    ("token ids", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_source(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
