"""Reports on the stored star schema. Facts may repeat under new surrogate keys, so both reports deduplicate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    get,
    grouping_id,
    lit,
    mode,
    try_divide,
    when,
)

from airstar.functions.measures import null_if_negative
from airstar.functions.times import HOUR
from airstar.plans.lookups import with_attributes, with_location, with_sun_hours
from airstar.schemas import (
    DATE_DIM,
    DIMENSIONS,
    LOCATION_DIM,
    POLLUTANTS_FACT,
    WEATHER_DIM,
    WEATHER_FACT,
)
from airstar.sources.inputs import Inputs
from airstar.sources.star_store import Star

ROLLUP_POLLUTANTS = ("pm2_5", "pm10", "no2")


def roll_up_pollution(star: Star) -> DataFrame:
    """Roll up readings by country, city and date, with a subtotal at each level.

    Facts are pre-aggregated by day, so the rollup replicates only the daily sums to each level.
    """
    readings = star[POLLUTANTS_FACT].drop("pollutants_sk", "weather_sk").distinct()
    readings = with_attributes(readings, star, DATE_DIM, "date", how="inner")
    levels = {
        name: null_if_negative(f"pollution_components_{name}")
        for name in ROLLUP_POLLUTANTS
    }
    daily_totals = readings.groupBy("location_sk", "date").agg(
        count("*").alias("readings"),
        *[F.sum(level).alias(f"sum_{name}") for name, level in levels.items()],
        *[count(level).alias(f"count_{name}") for name, level in levels.items()],
        F.max("pollution_main_aqi").alias("worst_aqi"),
    )
    grain = get(lit(["day", "city", "country", "total"]), bit_count(grouping_id()))
    means = {
        f"mean_{name}": try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}"))
        for name in levels
    }
    return (
        with_attributes(
            daily_totals, star, LOCATION_DIM, "sys_country", "city", how="inner"
        )
        .rollup("sys_country", "city", "date")
        .agg(
            grain.alias("grain"),
            F.sum("readings").alias("readings"),
            *[mean.alias(name) for name, mean in means.items()],
            F.max("worst_aqi").alias("worst_aqi"),
        )
        .select("grain", "sys_country", "city", "date", "readings", *means, "worst_aqi")
    )


def summarize_weather(star: Star) -> DataFrame:
    """Aggregate temperature, humidity, daylight hours and the most frequent condition per city and date.

    Ties between conditions are broken by name.
    """
    facts = star[WEATHER_FACT].drop(WEATHER_FACT.key).distinct()
    facts = with_attributes(facts, star, DATE_DIM, "date", how="inner")
    facts = with_location(facts, star, "city", spread_by="date_sk", how="inner")
    facts = with_sun_hours(
        with_attributes(facts, star, WEATHER_DIM, "weather_main"), star
    )
    daylight_hours = (col("sunset_hour") - col("sunrise_hour")).cast("bigint") / HOUR
    return facts.groupBy("city", "date").agg(
        count("*").alias("observations"),
        F.min("main_temp").alias("min_temp"),
        avg("main_temp").alias("mean_temp"),
        F.max("main_temp").alias("max_temp"),
        avg("main_humidity").alias("mean_humidity"),
        mode("weather_main", deterministic=True).alias("usual_condition"),
        avg(when(daylight_hours > 0, daylight_hours)).alias("mean_daylight_hours"),
    )


def pollution_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored pollutant facts by country, city and day, with subtotals and a grand total."""
    return roll_up_pollution(
        Inputs(spark, data_dir).stored_star((DATE_DIM, LOCATION_DIM, POLLUTANTS_FACT))
    )


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored weather facts per city and day."""
    return summarize_weather(
        Inputs(spark, data_dir).stored_star((*DIMENSIONS, WEATHER_FACT))
    )
