"""Transform job: build the full star schema from the raw logs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airstar.functions.json_text import decode_json
from airstar.operators.columns import union_by_name
from airstar.plans.entries import FeedEntries
from airstar.plans.facts import append_to_star
from airstar.plans.lookups import with_natural_keys
from airstar.runtime import run_concurrently, materialize, run_folder
from airstar.schemas import (
    DIMENSIONS,
    FACTS,
    FEEDS,
    PAYLOAD_SCHEMAS,
    POLLUTANTS_FACT,
    WEATHER_FACT,
    StarTable,
)
from airstar.sources.formats import CSV
from airstar.sources.inputs import Inputs
from airstar.sources.keyed_logs import FILE_ORDER, parse_log_files
from airstar.sources.quarantine import Quarantine
from airstar.sources.star_store import Star, StarStore

PRIMARY_MEASURES = {
    WEATHER_FACT: "main_temp",
    POLLUTANTS_FACT: "pollution_components_pm2_5",
}


def list_star(star: Star, *extra_columns: str) -> DataFrame:
    """Union all five tables into one listing of surrogate keys, natural keys and, for facts, the primary measure.

    ``extra_columns`` are appended to the output and must exist in every table.
    """
    dimension_dfs = [
        to_listing_rows(dim, star[dim], dim.natural_key, *extra_columns)
        for dim in DIMENSIONS
    ]
    facts_df = union_by_name(
        to_listing_rows(
            fact,
            star[fact],
            col(measure).alias("measure"),
            *[dim.key for dim in DIMENSIONS],
            *extra_columns,
        )
        for fact, measure in PRIMARY_MEASURES.items()
    )
    listing_df = union_by_name([*dimension_dfs, with_natural_keys(facts_df, star)])
    return listing_df.select(
        "table_name", "sk", "city", "weather_id", "date_time", "measure", *extra_columns
    )


def to_listing_rows(
    table: StarTable, df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select the table's name as ``table_name``, its surrogate key as ``sk``, and the given columns."""
    return df.select(
        lit(table.name).alias("table_name"), col(table.key).alias("sk"), *columns
    )


def load_log_files(
    files_df: DataFrame, store: StarStore, quarantine: Quarantine
) -> None:
    """Append JSON log files keyed by city to the star schema, quarantining malformed files."""
    parsed = parse_log_files(files_df)

    def decode_log(feed: str) -> DataFrame:
        payload = decode_json(col("payload_json"), PAYLOAD_SCHEMAS[feed]).alias(
            "payload"
        )
        return materialize(
            parsed.entries.filter(col("feed") == feed).select(
                *FILE_ORDER, "city", payload
            )
        )

    *logs, _ = run_concurrently(
        store.spark,
        [
            *[partial(decode_log, feed) for feed in FEEDS],
            partial(quarantine.add, parsed.unreadable),
        ],
    )
    append_to_star(store, FeedEntries.from_logs(*logs, order=FILE_ORDER), FACTS)


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new star schema from the two raw logs and return its rows."""
    store = StarStore(spark, run_folder(spark, "build_star"))
    append_to_star(store, FeedEntries.from_logs(*Inputs(spark, data_dir).logs()), FACTS)
    return list_star(store.read())


def refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new raw log entries to the stored star schema and return its rows. Existing rows and keys never change."""
    inputs = Inputs(spark, data_dir)
    store = StarStore(spark, run_folder(spark, "refresh_star"), base=inputs.stored_path)
    append_to_star(store, FeedEntries.from_logs(*inputs.logs()), FACTS)
    return list_star(store.read())


def transform_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a star schema as five CSV tables from the JSON log files and return its rows."""
    run_dir = run_folder(spark, "transform_log_files")
    store = StarStore(spark, f"{run_dir}/star", file_format=CSV)
    load_log_files(
        Inputs(spark, data_dir).log_files(),
        store,
        Quarantine(spark, f"{run_dir}/quarantine"),
    )
    return list_star(store.read())
