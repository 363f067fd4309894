"""Grouping of nearby cities into airsheds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from airstar.analytics.series import observations
from airstar.operators.dedup import first_by_key
from airstar.operators.joins import join_null_safe
from airstar.operators.neighbours import with_neighbourhoods
from airstar.runtime import materialize
from airstar.schemas import LOG_ORDER, WEATHER
from airstar.sources.inputs import Inputs


def group_airsheds(weather_log: DataFrame, radius_km: float = 25) -> DataFrame:
    """Group cities into airsheds: the connected components formed by linking cities within ``radius_km``.

    Each airshed is named after its lexicographically first city. A city's location comes from its first entry with
    both coordinates.
    """
    coordinates = (
        observations(weather_log).select("city", "lat", "lon", *LOG_ORDER).dropna()
    )
    cities = materialize(
        first_by_key(coordinates, ["city"], LOG_ORDER).drop(*LOG_ORDER)
    )
    city_components = materialize(with_neighbourhoods(cities, radius_km))
    airsheds = city_components.groupBy("neighbourhood").agg(
        F.min("city").alias("airshed"), count("*").alias("airshed_cities")
    )
    city_airsheds = join_null_safe(city_components, airsheds, ["neighbourhood"])
    return city_airsheds.select("city", "airshed", "airshed_cities", "neighbours")


def airshed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities connected by hops of at most 25 km, which also reveals locations polled under several names."""
    return group_airsheds(Inputs(spark, data_dir).log(WEATHER))
