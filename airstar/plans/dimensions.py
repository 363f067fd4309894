"""Build the three dimensions. They are insert-only (SCD Type 0): a member's key and attributes never change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airstar.functions.times import calendar_parts, epoch_to_timestamp
from airstar.operators.dedup import first_by_key
from airstar.operators.joins import anti_join_null_safe
from airstar.operators.ordered import (
    assign_surrogate_keys,
    assign_keys_single_partition,
)
from airstar.plans.entries import FeedEntries
from airstar.runtime import run_folder
from airstar.schemas import DATE_DIM, LOCATION_DIM, WEATHER_DIM, Dimension
from airstar.sources.inputs import Inputs
from airstar.sources.star_store import StarStore


def build_dimension(dimension: Dimension, entries: FeedEntries) -> DataFrame:
    """Build a dimension for an initial load, assigning surrogate keys from 0 in first-seen order."""
    members_df, order = _extract_members(dimension, entries)
    if dimension is DATE_DIM:
        return members_df.withColumnRenamed("hour_rank", dimension.key)
    return assign_surrogate_keys(members_df, dimension.key, order)


def upsert_dimension(
    store: StarStore, dimension: Dimension, entries: FeedEntries
) -> None:
    """Append members with a new natural key, continuing the existing surrogate key sequence. Idempotent."""
    table = store[dimension]
    if table.is_unwritten():
        table.append(build_dimension(dimension, entries))
    else:
        table.append(
            build_new_members(
                dimension, entries, table.read(), table.next_value(dimension.key)
            )
        )


def build_new_members(
    dimension: Dimension, entries: FeedEntries, existing_df: DataFrame, start: int
) -> DataFrame:
    """Return the members whose natural key is not in ``existing_df``, keyed from ``start`` in first-seen order."""
    members_df, order = _extract_members(dimension, entries)
    if dimension is DATE_DIM:
        new_members_df = members_df.join(
            existing_df, dimension.natural_key, "left_anti"
        )
        return assign_keys_single_partition(
            new_members_df, dimension.key, order, start
        ).select(*dimension.schema.names)
    return assign_surrogate_keys(
        anti_join_null_safe(members_df, existing_df, [dimension.natural_key]),
        dimension.key,
        order,
        start,
    )


def _extract_members(
    dimension: Dimension, entries: FeedEntries
) -> tuple[DataFrame, Sequence[str]]:
    """Return the dimension members in ``entries``, without surrogate keys, and the names of the extra sort columns."""
    if dimension is DATE_DIM:
        hours_df = entries.hours.select(
            "hour_rank", epoch_to_timestamp("hour_start").alias("date_time")
        )
        return hours_df.withColumns(calendar_parts(col("date_time"))), ["hour_rank"]
    columns = [*dimension.attributes, *entries.order]
    if dimension is LOCATION_DIM:
        return entries.cities.select(*columns), entries.order
    return (
        first_by_key(
            entries.sightings.select(*columns), [dimension.natural_key], entries.order
        ),
        entries.order,
    )


def build_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per UTC hour in which there was a reading, an observation, a sunrise or a sunset."""
    return build_dimension(
        DATE_DIM, FeedEntries.from_logs(*Inputs(spark, data_dir).logs())
    )


def build_weather_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per weather condition id, with its first-seen description and icon."""
    return build_dimension(
        WEATHER_DIM, FeedEntries.from_logs(*Inputs(spark, data_dir).logs())
    )


def build_location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per city present in both feeds, with the attributes of its first weather entry."""
    return build_dimension(
        LOCATION_DIM, FeedEntries.from_logs(*Inputs(spark, data_dir).logs())
    )


def upsert_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new hours from the logs into the stored date dimension and return it."""
    return _load_dimension(spark, data_dir, DATE_DIM)


def upsert_weather_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new conditions from the logs into the stored weather dimension and return it."""
    return _load_dimension(spark, data_dir, WEATHER_DIM)


def upsert_location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new cities from the logs into the stored location dimension and return it."""
    return _load_dimension(spark, data_dir, LOCATION_DIM)


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    store = StarStore(
        spark, run_folder(spark, f"upsert_{dimension.name}"), base=inputs.stored_path
    )
    upsert_dimension(store, dimension, FeedEntries.from_logs(*inputs.logs()))
    return store[dimension].read()
