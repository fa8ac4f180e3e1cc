"""Reading corpus tables, cutting lineage through shared storage, and filtering whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import new_work_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder, so that later stages and lost
    executors read it again instead of computing it again."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(documents: DataFrame):
    """Tells apart the texts of rows that share a ``doc_id``."""
    return F.xxhash64(documents["text"])


def keep_listed(documents: DataFrame, listed: DataFrame) -> DataFrame:
    """Rows of ``documents`` whose ``(doc_id, text_key)`` is in ``listed``, equal ones once.

    All columns of ``documents`` stay as they are, whatever their names.
    """
    packed = documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row"),
                              documents["doc_id"].alias("doc"), text_key(documents).alias("key"))
    wanted = listed.select(F.col("doc_id").alias("doc_"), F.col("text_key").alias("key_"))
    found = packed.join(wanted, F.col("doc").eqNullSafe(F.col("doc_"))
                        & (F.col("key") == F.col("key_")), "left_semi")
    one = Window.partitionBy("doc", "key").orderBy(F.lit(1))
    return found.withColumn("n", F.row_number().over(one)).where("n = 1").select("row.*")


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``label, text`` of at most ``per_label`` rows of each label, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``label``. The chosen ids are few, so they are broadcast.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labels.where("label is not null and doc_id is not null").select("doc_id", "label")
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_label).drop("n"))
    return _texts_of(documents, chosen).select("label", "text")


def sample(documents: DataFrame, ids: DataFrame, limit: int) -> DataFrame:
    """``text`` of at most ``limit`` rows of ``ids``, chosen by a hash of their ``doc_id``.

    Every task passes on its first ``limit`` ids only; a window over one label sends all of them to
    one task when the limit is above a thousand.
    """
    chosen = (ids.where("doc_id is not null").select("doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return _texts_of(documents, chosen).select("text")


def _texts_of(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text"))
