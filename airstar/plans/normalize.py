"""Flatten the nested raw logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airstar.functions.times import epoch_to_timestamp
from airstar.operators.columns import columns_except, columns_matching
from airstar.operators.nested import flatten_structs, extract_first_element
from airstar.schemas import MEASURE_PREFIXES, POLLUTION, WEATHER
from airstar.sources.inputs import Inputs

READING_TIME = "pollution_dt"
OBSERVATION_TIMES = ("dt", "sys_sunrise", "sys_sunset")


def flatten_weather(log: DataFrame) -> DataFrame:
    """Flatten each weather log entry into one *observation* row with a column per payload field.

    The ``weather_*`` columns come from the first condition. Times stay in Unix seconds, and extra payload fields
    become extra columns.
    """
    return flatten_structs(
        extract_first_element(_unnest_payload(log), "weather", "weather")
    )


def flatten_pollution(log: DataFrame) -> DataFrame:
    """Flatten each pollution log entry into one *reading* row, dropping the coordinates.

    The ``pollution_*`` columns come from the first element of the payload's ``list``.
    """
    return flatten_structs(
        extract_first_element(_unnest_payload(log).drop("coord"), "list", "pollution")
    )


def measure_columns(flat_df: DataFrame, feed: str) -> list[str]:
    """Return the column names that start with the feed's measure prefix."""
    return columns_matching(flat_df, f"^{MEASURE_PREFIXES[feed]}")


def _unnest_payload(log: DataFrame) -> DataFrame:
    return log.select(*columns_except(log, ["payload"]), "payload.*")


def _with_timestamps(df: DataFrame, epoch_columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: epoch_to_timestamp(name) for name in epoch_columns})


def normalize_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened weather log with UTC timestamps, one row per entry."""
    log = Inputs(spark, data_dir).log(WEATHER).select("entry_id", "city", "payload")
    return _with_timestamps(flatten_weather(log), OBSERVATION_TIMES)


def normalize_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened pollution log with UTC timestamps, one row per entry."""
    log = Inputs(spark, data_dir).log(POLLUTION).select("entry_id", "city", "payload")
    return _with_timestamps(flatten_pollution(log), [READING_TIME])
