"""Helpers for reading corpus tables and joining per-document results back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from airstar.operators.joins import broadcast_if_small
from airstar.runtime import materialize_as_table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document belongs to ``fold``. Folds are assigned deterministically by hashing ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_by_doc_id(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join flat ``results`` rows to documents on ``doc_id`` using null-safe equality.

    ``results`` is broadcast if it is small enough, which avoids shuffling the document text.
    """
    join_key = unique_column_name(docs, "other_id")
    results = broadcast_if_small(
        materialize_as_table(results.withColumnRenamed("doc_id", join_key))
    )
    return docs.join(results, col("doc_id").eqNullSafe(col(join_key)), how).drop(
        join_key
    )
