"""Readers for corpus tables stored in a directory of Parquet files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.runtime import ensure_parallelism

FOLDS = 5
# Holdout fold: its labels are excluded from classifier training so it can measure accuracy.
CLASSIFIER_FOLD = 0


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read every document's ``doc_id`` and ``text``, with enough partitions to use all cores."""
    return ensure_parallelism(
        table(spark, corpus_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def load_training_tables(
    spark: SparkSession, corpus_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all documents and the labels outside the holdout fold."""
    labels_df = table(spark, corpus_dir, "labels").filter(~in_fold(CLASSIFIER_FOLD))
    return table(spark, corpus_dir, "documents"), labels_df


def in_fold(fold: int, key: str = "doc_id") -> Column:
    """Return a predicate for rows whose key hashes to ``fold``. Null keys match no fold."""
    return (F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS).eqNullSafe(fold)
