"""Air-quality aggregations by day, month and time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    inline,
    isnotnull,
    lit,
    month,
    percentile_approx,
    pmod,
    row_number,
    struct,
    year,
)

from airstar.analytics.series import (
    deduplicate_entries,
    extract_first_readings,
    get_hourly_pm2_5,
    hourly_readings,
    observations,
)
from airstar.functions.measures import AQI_LEVELS, null_if_negative
from airstar.functions.times import DAY, HOUR, epoch_to_date, floor_to_hour, is_weekend
from airstar.operators.dedup import first_by_key
from airstar.schemas import LOG_ORDER, POLLUTANTS, POLLUTION
from airstar.sources.inputs import Inputs

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}

# The rank error of an approximate percentile is at most the value count divided by this accuracy.
PERCENTILE_ACCURACY = 1000


def summarize_daily_air_quality(
    weather_log: DataFrame, pollution_log: DataFrame
) -> DataFrame:
    """Aggregate the readings included in the star schema by city and UTC date.

    Each reading is counted once, not once per weather condition.
    """
    readings = extract_first_readings(pollution_log).filter(isnotnull("dt"))
    daily_stats = (
        readings.select("city", floor_to_hour("dt").alias("hour"), "aqi", *POLLUTANTS)
        .distinct()
        .groupBy("city", epoch_to_date("hour").alias("date"))
        .agg(
            count("*").alias("readings"),
            avg(null_if_negative("pm2_5")).alias("mean_pm2_5"),
            F.max("aqi").alias("worst_aqi"),
        )
    )
    return daily_stats.join(weather_log.select("city").distinct(), "city")


def count_hours_by_aqi_level(pollution_log: DataFrame) -> DataFrame:
    """Count the hours at each AQI level, and those without a valid AQI, per city and month."""
    date, aqi = epoch_to_date("hour"), col("aqi")
    return (
        hourly_readings(pollution_log, "aqi")
        .groupBy("city", year(date).alias("year"), month(date).alias("month"))
        .agg(
            *[count_if(aqi == level).alias(f"aqi_{level}") for level in AQI_LEVELS],
            (count("*") - count_if(aqi.isin(*AQI_LEVELS))).alias("aqi_unknown"),
        )
    )


def rank_cities(pollution_log: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` cities by mean PM2.5 for each date, breaking ties by name.

    Each task keeps only its local top N before the shuffle.
    """
    rank_window = Window.partitionBy("date").orderBy(desc("mean_pm2_5"), "city")
    return (
        get_hourly_pm2_5(pollution_log)
        .groupBy(epoch_to_date("hour").alias("date"), "city")
        .agg(
            count("*").alias("valid_hours"),
            F.round(avg("pm2_5"), 6).alias("mean_pm2_5"),
        )
        .select(
            "date",
            row_number().over(rank_window).alias("place"),
            "city",
            "valid_hours",
            "mean_pm2_5",
        )
        .filter(col("place") <= places)
    )


def profile_local_hours(weather_log: DataFrame, pollution_log: DataFrame) -> DataFrame:
    """Compute mean pollutant levels by city, local hour and weekend flag.

    Each city uses the first UTC offset reported in its weather entries.
    """
    pollutants = ("pm2_5", "no2", "o3")
    reported_offsets = (
        observations(weather_log)
        .filter(isnotnull("timezone"))
        .select("city", "timezone", *LOG_ORDER)
    )
    city_offsets = first_by_key(reported_offsets, ["city"], LOG_ORDER).drop(*LOG_ORDER)
    local_time = col("dt") + col("timezone")
    return (
        hourly_readings(pollution_log, *pollutants)
        .join(city_offsets, "city")
        .groupBy(
            "city",
            is_weekend(epoch_to_date(local_time)).alias("is_weekend"),
            (pmod(local_time, lit(DAY)) / HOUR).cast("int").alias("local_hour"),
        )
        .agg(
            count("*").alias("readings"),
            *[avg(null_if_negative(name)).alias(f"mean_{name}") for name in pollutants],
        )
    )


def estimate_percentiles(pollution_log: DataFrame) -> DataFrame:
    """Compute approximate percentiles per city and pollutant.

    Mergeable sketches avoid collecting all of a city's values in one place.
    """
    summaries = [
        struct(
            lit(name).alias("pollutant"),
            count(null_if_negative(name)).alias("readings"),
            percentile_approx(
                null_if_negative(name), list(PERCENTILES.values()), PERCENTILE_ACCURACY
            ).alias("levels"),
        )
        for name in POLLUTANTS
    ]
    percentile_columns = [
        get("levels", index).alias(name) for index, name in enumerate(PERCENTILES)
    ]
    return (
        deduplicate_entries(extract_first_readings(pollution_log), "city", *POLLUTANTS)
        .groupBy("city")
        .agg(array(*summaries).alias("summaries"))
        .select("city", inline("summaries"))
        .filter("readings > 0")
        .select("city", "pollutant", "readings", *percentile_columns)
    )


def daily_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily mean PM2.5 and worst air-quality index."""
    return summarize_daily_air_quality(*Inputs(spark, data_dir).logs())


def monthly_aqi_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours at each air-quality level per city and month."""
    return count_hours_by_aqi_level(Inputs(spark, data_dir).log(POLLUTION))


def most_polluted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cities with the highest mean PM2.5 on each day."""
    return rank_cities(Inputs(spark, data_dir).log(POLLUTION))


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean pollution by local hour, for weekdays and weekends."""
    return profile_local_hours(*Inputs(spark, data_dir).logs())


def approx_pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 98th percentiles per city and pollutant."""
    return estimate_percentiles(Inputs(spark, data_dir).log(POLLUTION))
