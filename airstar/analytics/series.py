"""Time-series views of the logs, with short column names and times in Unix seconds.

Cities are polled at irregular times, some far more often than others. Most reports therefore start from *hourly*
series, which keep the latest entry per city and UTC hour. This downsampling is an aggregation, so it reduces the rows
of a heavily polled city before the shuffle. Each city then has at most 8,784 rows a year, so the size of a per-city
window partition is bounded by the time range rather than by log volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, isnotnull, lit

from airstar.functions.times import floor_to_hour
from airstar.operators.dedup import last_by_key
from airstar.schemas import ENVELOPE, POLLUTION, WEATHER


def extract_first_readings(pollution_log: DataFrame) -> DataFrame:
    """Flatten each entry's first reading into ``dt``, ``aqi`` and one column per pollutant."""
    entries = pollution_log.withColumn("reading", get("payload.list", 0))
    return entries.select(
        *ENVELOPE.names, "reading.dt", "reading.main.aqi", "reading.components.*"
    )


def observations(weather_log: DataFrame) -> DataFrame:
    """Extract each entry's ``dt``, first ``weather_id``, main measures, ``visibility``, coordinates and ``timezone``."""
    return weather_log.select(
        *ENVELOPE.names,
        "payload.dt",
        get("payload.weather", 0)["id"].alias("weather_id"),
        "payload.main.*",
        "payload.visibility",
        "payload.coord.*",
        "payload.timezone",
    )


def union_feed_logs(weather_log: DataFrame, pollution_log: DataFrame) -> DataFrame:
    """Union both logs, keeping ``feed``, the envelope columns and ``dt`` but no measures."""
    weather = observations(weather_log).select(
        lit(WEATHER).alias("feed"), *ENVELOPE.names, "dt"
    )
    pollution = extract_first_readings(pollution_log).select(
        lit(POLLUTION).alias("feed"), *ENVELOPE.names, "dt"
    )
    return weather.union(pollution)


def deduplicate_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """Select ``entry_id`` and the given columns, dropping redeliveries. Assumes rows with the same ID are identical."""
    return entries.select("entry_id", *columns).distinct()


def hourly(entries: DataFrame, *value_columns: str) -> DataFrame:
    """Return the latest entry's ``dt`` and values per ``city`` and ``hour``. Ties go to the last entry ingested."""
    timestamped = entries.filter(isnotnull("dt")).select(
        "city", "dt", "entry_id", *value_columns
    )
    latest = last_by_key(
        timestamped.withColumn("hour", floor_to_hour("dt")),
        ["hour", "city"],
        ["dt", "entry_id"],
    )
    return latest.drop("entry_id")


def hourly_readings(pollution_log: DataFrame, *value_columns: str) -> DataFrame:
    return hourly(extract_first_readings(pollution_log), *value_columns)


def get_hourly_pm2_5(pollution_log: DataFrame) -> DataFrame:
    """Return hourly PM2.5 per city, dropping hours whose latest reading is null or negative."""
    return hourly_readings(pollution_log, "pm2_5").filter("pm2_5 >= 0").drop("dt")
