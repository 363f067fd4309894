"""Time-series analysis of hourly pollution per city: rolling means, episodes, spikes, gaps and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lead,
    lit,
    median,
    min_by,
    regr_slope,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from airstar.analytics.series import get_hourly_pm2_5, hourly_readings
from airstar.functions.measures import POOR_AQI_LEVELS, null_if_negative, has_variation
from airstar.functions.times import DAY, HOUR, epoch_to_timestamp
from airstar.schemas import POLLUTANTS, POLLUTION
from airstar.sources.inputs import Inputs

# The averaging periods, in hours, for which air-quality limits are usually set.
ROLLING_WINDOW_HOURS = {"pm2_5": 24, "o3": 8}


def compute_rolling_means(pollution_log: DataFrame) -> DataFrame:
    """Compute each pollutant's trailing mean and count of valid hours for every hour with a reading."""
    columns = []
    for name, hours in ROLLING_WINDOW_HOURS.items():
        window = (
            Window.partitionBy("city")
            .orderBy("hour")
            .rangeBetween(-(hours - 1) * HOUR, 0)
        )
        columns.append(avg(name).over(window).alias(f"{name}_{hours}h"))
        columns.append(count(name).over(window).alias(f"{name}_hours"))
    return (
        hourly_readings(pollution_log, *ROLLING_WINDOW_HOURS)
        .withColumns({name: null_if_negative(name) for name in ROLLING_WINDOW_HOURS})
        .select("city", epoch_to_timestamp("hour").alias("date_time"), *columns)
    )


def find_episodes(pollution_log: DataFrame) -> DataFrame:
    """Find runs of consecutive hours with a poor AQI. A missing hour ends a run."""
    poor_hours = hourly_readings(pollution_log, "aqi", "pm2_5").filter(
        col("aqi").isin(*POOR_AQI_LEVELS)
    )
    # Gaps and islands: the hour minus the row number is constant within a run, so it serves as the run ID.
    run_id = (
        col("hour")
        - row_number().over(Window.partitionBy("city").orderBy("hour")).cast("bigint")
        * HOUR
    )
    peak_sort_key = when(col("pm2_5") >= 0, struct(-col("pm2_5"), "hour"))
    return (
        poor_hours.withColumn("run", run_id)
        .groupBy("city", "run")
        .agg(
            epoch_to_timestamp(F.min("hour")).alias("first_hour"),
            epoch_to_timestamp(F.max("hour")).alias("last_hour"),
            count("*").alias("duration_hours"),
            F.max("aqi").alias("worst_aqi"),
            F.max(null_if_negative("pm2_5")).alias("peak_pm2_5"),
            epoch_to_timestamp(min_by("hour", peak_sort_key)).alias("peak_hour"),
        )
        .drop("run")
    )


def find_spikes(pollution_log: DataFrame, threshold: float = 6) -> DataFrame:
    """Find hours whose PM2.5 is more than ``threshold`` median absolute deviations above the city's median."""
    city_window = Window.partitionBy("city")
    deviation = col("pm2_5") - col("city_median")
    return (
        get_hourly_pm2_5(pollution_log)
        .withColumn("city_median", median("pm2_5").over(city_window))
        .withColumn("city_spread", median(F.abs(deviation)).over(city_window))
        .withColumn("score", try_divide(deviation, "city_spread"))
        .filter(F.round("score", 6) > threshold)
        .select(
            "city",
            epoch_to_timestamp("hour").alias("date_time"),
            "pm2_5",
            "city_median",
            "city_spread",
            "score",
        )
    )


def interpolate_gaps(pollution_log: DataFrame, max_missing_hours: int = 6) -> DataFrame:
    """Return hourly PM2.5, filling gaps of at most ``max_missing_hours`` by linear interpolation."""
    city_window = Window.partitionBy("city").orderBy("hour")
    steps, step = col("steps"), col("step")
    hours_to_fill = when(steps - 1 <= max_missing_hours, steps - 1).otherwise(0)
    return (
        get_hourly_pm2_5(pollution_log)
        .withColumn(
            "steps", ((lead("hour").over(city_window) - col("hour")) / HOUR).cast("int")
        )
        .withColumn("rise", lead("pm2_5").over(city_window) - col("pm2_5"))
        .withColumn("step", explode(sequence(lit(0), hours_to_fill)))
        .select(
            "city",
            epoch_to_timestamp(col("hour") + step * HOUR).alias("date_time"),
            (
                col("pm2_5") + when(step > 0, col("rise") * step / steps).otherwise(0)
            ).alias("pm2_5"),
            (step > 0).alias("is_filled"),
        )
    )


def fit_trends(pollution_log: DataFrame) -> DataFrame:
    """Fit a least-squares slope, in change per day, for each city and pollutant with at least two valid hours."""
    slope = when(has_variation("level"), regr_slope("level", "hour") * DAY).otherwise(
        0.0
    )
    return (
        hourly_readings(pollution_log, *POLLUTANTS)
        .unpivot(["city", "hour"], list(POLLUTANTS), "pollutant", "level")
        .filter("level >= 0")
        .groupBy("city", "pollutant")
        .agg(
            count("*").alias("valid_hours"),
            epoch_to_timestamp(F.min("hour")).alias("first_hour"),
            epoch_to_timestamp(F.max("hour")).alias("last_hour"),
            avg("level").alias("mean_level"),
            slope.alias("change_per_day"),
        )
        .filter("valid_hours >= 2")
    )


def rolling_pollutant_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's trailing 24-hour PM2.5 and 8-hour ozone means."""
    return compute_rolling_means(Inputs(spark, data_dir).log(POLLUTION))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's continuous periods of poor air quality, with their duration and peak."""
    return find_episodes(Inputs(spark, data_dir).log(POLLUTION))


def pollution_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a city's PM2.5 was far above its median."""
    return find_spikes(Inputs(spark, data_dir).log(POLLUTION))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly PM2.5 series per city, interpolating gaps of up to six hours."""
    return interpolate_gaps(Inputs(spark, data_dir).log(POLLUTION))


def pollution_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the linear trend of each pollutant in each city."""
    return fit_trends(Inputs(spark, data_dir).log(POLLUTION))
