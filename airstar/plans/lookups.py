"""Dimension lookups between natural keys and surrogate keys.

A dimension is broadcast only if its measured size is small. Otherwise hot keys are salted, or Spark splits the skewed
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from airstar.functions.times import (
    epoch_to_timestamp,
    floor_to_hour,
    timestamp_to_epoch,
)
from airstar.operators.joins import join_null_safe, join_lookup
from airstar.plans.normalize import (
    OBSERVATION_TIMES,
    READING_TIME,
    flatten_pollution,
    flatten_weather,
)
from airstar.schemas import (
    DATE_DIM,
    DIMENSIONS,
    LOCATION_DIM,
    POLLUTION,
    WEATHER,
    WEATHER_DIM,
    Dimension,
)
from airstar.sources.inputs import Inputs
from airstar.sources.star_store import Star

DATE_ROLES = dict(
    zip(
        OBSERVATION_TIMES, ("date_sk", "sunrise_date_sk", "sunset_date_sk"), strict=True
    )
)


def member_keys(star: Star, dimension: Dimension) -> DataFrame:
    """Map each natural key to its surrogate key, using the lowest if the dimension has duplicate members."""
    return (
        star[dimension]
        .groupBy(dimension.natural_key)
        .agg(F.min(dimension.key).alias(dimension.key))
    )


def with_key(df: DataFrame, star: Star, dimension: Dimension) -> DataFrame:
    """Add the dimension's surrogate key using a null-safe join on the natural key. Unmatched rows get null."""
    return join_null_safe(
        df, member_keys(star, dimension), [dimension.natural_key], "left"
    )


def with_date_key(
    df: DataFrame, star: Star, time_column: str, key: str = "date_sk", how: str = "left"
) -> DataFrame:
    """Look up the date key for the hour containing ``time_column`` (Unix seconds) and add it as ``key``."""
    # A century has under a million hours, so one task finds the lowest key of each without a shuffle.
    by_hour = (
        star[DATE_DIM]
        .coalesce(1)
        .groupBy(timestamp_to_epoch("date_time").alias("_hour"))
    )
    date_keys = by_hour.agg(F.min("date_sk").alias(key))
    return df.join(date_keys, floor_to_hour(time_column) == col("_hour"), how).drop(
        "_hour"
    )


def with_observation_keys(observations: DataFrame, star: Star) -> DataFrame:
    """Add the five foreign keys of the weather fact."""
    for time_column, key in DATE_ROLES.items():
        observations = with_date_key(observations, star, time_column, key)
    return with_key(with_key(observations, star, LOCATION_DIM), star, WEATHER_DIM)


def with_attributes(
    facts: DataFrame,
    star: Star,
    dimension: Dimension,
    *attributes: str,
    how: str = "left",
) -> DataFrame:
    """Join the given dimension attributes to the facts on the surrogate key."""
    return facts.join(
        star[dimension].select(dimension.key, *attributes), dimension.key, how
    )


def with_location(
    facts: DataFrame, star: Star, *attributes: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Skew-aware ``with_attributes`` for locations, which grow with the data. One city may have most of the facts."""
    locations = star[LOCATION_DIM].select(LOCATION_DIM.key, *attributes)
    return join_lookup(facts, locations, [LOCATION_DIM.key], by=spread_by, how=how)


def with_natural_keys(
    facts: DataFrame, star: Star, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Add the natural keys (hour, condition id and city) to facts keyed by ``sk``. Unmatched rows get null."""
    for dimension in dimensions:
        if dimension is LOCATION_DIM:
            facts = with_location(facts, star, dimension.natural_key, spread_by="sk")
        else:
            facts = with_attributes(facts, star, dimension, dimension.natural_key)
    return facts


def with_sun_hours(facts: DataFrame, star: Star) -> DataFrame:
    """Add ``sunrise_hour`` and ``sunset_hour`` to weather facts."""
    for role in ("sunrise", "sunset"):
        hours = (
            star[DATE_DIM]
            .select("date_sk", "date_time")
            .toDF(f"{role}_date_sk", f"{role}_hour")
        )
        facts = facts.join(hours, f"{role}_date_sk", "left")
    return facts


def lookup_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each reading's surrogate keys. An unknown hour drops the reading; an unknown city leaves its key null."""
    inputs = Inputs(spark, data_dir)
    star = inputs.stored_star((DATE_DIM, LOCATION_DIM))
    readings = flatten_pollution(inputs.log(POLLUTION)).select(
        "entry_id", "city", READING_TIME
    )
    dated_readings = with_date_key(readings, star, READING_TIME, how="inner").distinct()
    return with_key(dated_readings, star, LOCATION_DIM).withColumn(
        READING_TIME, epoch_to_timestamp(READING_TIME)
    )


def lookup_observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each observation's five surrogate keys in the stored dimensions and count the unresolved ones."""
    inputs = Inputs(spark, data_dir)
    observations = flatten_weather(inputs.log(WEATHER)).select(
        "entry_id", "city", "weather_id", *OBSERVATION_TIMES
    )
    foreign_keys = ["location_sk", "weather_sk", *DATE_ROLES.values()]
    return with_observation_keys(
        observations.distinct(), inputs.stored_star(DIMENSIONS)
    ).select(
        "entry_id",
        *foreign_keys,
        sum(isnull(key).cast("int") for key in foreign_keys).alias("unresolved"),
    )
