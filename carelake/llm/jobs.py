"""Corpus jobs: each reads its tables from a folder, applies one operator and returns the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (
    byte_pairs,
    exact_copies,
    good_texts,
    languages,
    main_text,
    mixing,
    near_copies,
    personal_data,
    source_terms,
    substrings,
    text_rules,
    token_links,
    toxicity,
)
from carelake.sources.tables import read_source


def _fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id in decimal."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _labels(spark: SparkSession, tables_dir: str, column: str, folds: int, held_out: int) -> DataFrame:
    return (read_source(spark, tables_dir, "labels").where(_fold(folds) != held_out)
            .select("doc_id", F.col(column).alias("label")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in each document once passages of 20 words seen earlier in the corpus are gone."""
    return substrings.remove_repeats(read_source(spark, tables_dir, "documents"), size=20)


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the document that stays of all those with the same text."""
    return exact_copies.exact_copies(read_source(spark, tables_dir, "documents")).drop("text_key")


def toxic_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the documents is held out from training."""
    scored = toxicity.score_texts(read_source(spark, tables_dir, "documents"),
                                  _labels(spark, tables_dir, "toxic", 5, 0))
    return scored.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score",
                         "predicted")


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to read each document so that small languages get more of the corpus's tokens."""
    documents = read_source(spark, tables_dir, "documents")
    rates = mixing.document_rates(documents, documents.select("doc_id", F.col("lang").alias("label")))
    return rates.withColumn("copies", mixing.copies(F.col("rate"), "doc_id", "text_key")).drop("text_key")


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents connected by word sets (three-word shingles) that agree to 90 percent."""
    documents = read_source(spark, tables_dir, "documents")
    return near_copies.near_copies(documents, size=3, percent=90).drop("text_key")


def text_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of each document and whether they pass."""
    return text_rules.judge(read_source(spark, tables_dir, "documents"),
                            read_source(spark, tables_dir, "labels"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return main_text.extract(read_source(spark, tables_dir, "pages"))


def tokenized_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of each document's byte-level BPE ids and of what they decode to."""
    return byte_pairs.encode(read_source(spark, tables_dir, "documents"), byte_pairs.read_ranks(spark))


def text_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document; a third of the documents is held out from training."""
    scored = good_texts.score_quality(read_source(spark, tables_dir, "documents"),
                                      _labels(spark, tables_dir, "quality", 3, 1))
    return scored.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
                         "predicted")


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document; a quarter of the documents is held out from learning."""
    documents = read_source(spark, tables_dir, "documents")
    known = documents.where(_fold(4) != 2).select("doc_id", F.col("lang").alias("label"))
    found = languages.predict_languages(documents, known)
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred",
                        "score")


def linked_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in each document."""
    return token_links.link_tokens(read_source(spark, tables_dir, "documents"), token_links.read_tokenizers(spark))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ in their terms, and by which terms they stand out."""
    return source_terms.audit(read_source(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts of exact formats, and where it stands."""
    return personal_data.find(read_source(spark, tables_dir, "documents"))
