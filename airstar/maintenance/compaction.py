"""Deduplicate the raw logs and the stored fact tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airstar.operators.columns import columns_except, union_by_name
from airstar.operators.dedup import deduplicate_with_counts
from airstar.runtime import run_concurrently, materialize, run_folder
from airstar.schemas import FACTS, FEEDS, Fact
from airstar.sources.inputs import Inputs
from airstar.sources.tables import SnapshotTable


def compact_log(log_df: DataFrame, path: str) -> DataFrame:
    """Write the first entry per city and payload, with its occurrence count in ``copies``, and return the new table."""
    log_df = log_df.drop("copies")
    deduped_df = deduplicate_with_counts(
        log_df,
        "entry_id",
        incidental=columns_except(log_df, ["entry_id", "city", "payload"]),
    )
    target = SnapshotTable(log_df.sparkSession, path, deduped_df.schema)
    target.replace(deduped_df)
    return target.read()


def compact_fact(fact_df: DataFrame, fact: Fact, target: SnapshotTable) -> DataFrame:
    """Deduplicate facts that differ only in surrogate key, keeping the lowest key, and write them to ``target``.

    The target is replaced atomically once the write completes, so it may be the table that ``fact_df`` was read from.
    Returns the deduplicated facts with a ``copies`` count, which is not written to the table.
    """
    deduped_df = materialize(deduplicate_with_counts(fact_df, fact.key))
    target.replace(deduped_df)
    return deduped_df


def compact_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copies of both raw logs without redelivered rows or duplicate payloads, and return the retained entries."""
    inputs = Inputs(spark, data_dir)
    output_dir = run_folder(spark, "compact_raw_log")

    def compact(feed: str) -> DataFrame:
        deduped_df = compact_log(inputs.log(feed), f"{output_dir}/{feed}_log")
        return deduped_df.select(
            lit(feed).alias("feed"), "entry_id", "city", "ingested_at", "copies"
        )

    return union_by_name(
        run_concurrently(spark, [partial(compact, feed) for feed in FEEDS])
    )


def compact_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copies of both fact tables without duplicates from re-appended history, and return the retained facts."""
    inputs = Inputs(spark, data_dir)
    output_dir = run_folder(spark, "compact_stored_facts")

    def compact(fact: Fact) -> DataFrame:
        stored_df = inputs.stored(fact)
        deduped_df = compact_fact(
            stored_df,
            fact,
            SnapshotTable(spark, f"{output_dir}/{fact.name}", stored_df.schema),
        )
        id_cols = [lit(fact.name).alias("table_name"), col(fact.key).alias("sk")]
        return deduped_df.select(
            *id_cols, "location_sk", "weather_sk", "date_sk", "copies"
        )

    return union_by_name(
        run_concurrently(spark, [partial(compact, fact) for fact in FACTS])
    )
