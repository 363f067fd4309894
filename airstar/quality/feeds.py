"""Data quality checks for the two feeds: reconciliation, gaps, ingestion delays, and out-of-range or stale values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    struct,
    when,
)

from airstar.analytics.series import (
    union_feed_logs,
    deduplicate_entries,
    extract_first_readings,
    observations,
)
from airstar.functions.measures import AQI_LEVELS, null_if_negative
from airstar.functions.times import (
    HOUR,
    epoch_to_date,
    epoch_to_timestamp,
    floor_to_hour,
    timestamp_to_epoch,
)
from airstar.operators.dedup import last_by_key
from airstar.operators.ordered import collapse_runs, with_preceding_max
from airstar.plans.normalize import READING_TIME, flatten_pollution, flatten_weather
from airstar.schemas import FEEDS, MAIN_MEASURES, POLLUTANTS, POLLUTION, WEATHER
from airstar.sources.inputs import Inputs

# Inclusive valid range per measure. Unlisted measures accept any non-negative value.
POSSIBLE_RANGES = {"humidity": (0, 100), "aqi": (min(AQI_LEVELS), max(AQI_LEVELS))}


def count_city_pairs(weather_log: DataFrame, pollution_log: DataFrame) -> DataFrame:
    """Count distinct observation-reading pairs for each city in both logs, in total and within the same clock hour.

    Pair counts are computed by multiplying row counts, which avoids the join.
    """

    def extract_event_hours(
        flat_df: DataFrame, feed: str, time_column: str
    ) -> DataFrame:
        return flat_df.distinct().select(
            lit(feed).alias("feed"), "city", floor_to_hour(time_column).alias("hour")
        )

    weather_df = extract_event_hours(
        flatten_weather(weather_log.select("city", "payload")), WEATHER, "dt"
    )
    pollution_df = extract_event_hours(
        flatten_pollution(pollution_log.select("city", "payload")),
        POLLUTION,
        READING_TIME,
    )
    same_hour_pairs = when(isnotnull("hour"), col(WEATHER) * col(POLLUTION)).otherwise(
        0
    )
    return (
        _count_by_hour(weather_df.union(pollution_df))
        .groupBy("city")
        .agg(
            F.sum(WEATHER).alias("observations"),
            F.sum(POLLUTION).alias("readings"),
            (F.sum(WEATHER) * F.sum(POLLUTION)).alias("pairs"),
            F.sum(same_hour_pairs).alias("same_hour_pairs"),
        )
        .filter("pairs > 0")
    )


def reconcile(weather_log: DataFrame, pollution_log: DataFrame) -> DataFrame:
    """Count each feed's entries and the clock hours covered by both feeds or only one, per city and ingest date."""
    ingest_hour = floor_to_hour(timestamp_to_epoch("ingested_at"))
    entries_df = union_feed_logs(weather_log, pollution_log).withColumn(
        "hour", ingest_hour
    )
    hourly_df = _count_by_hour(deduplicate_entries(entries_df, "feed", "city", "hour"))
    daily_df = hourly_df.groupBy(
        "city", epoch_to_date("hour").alias("ingest_date")
    ).agg(
        F.sum(WEATHER).alias("weather_entries"),
        F.sum(POLLUTION).alias("pollution_entries"),
        count_if(least(*FEEDS) > 0).alias("both_hours"),
        count_if(col(POLLUTION) == 0).alias("weather_only_hours"),
        count_if(col(WEATHER) == 0).alias("pollution_only_hours"),
    )
    # The window partitions are small: after aggregation, each city has one row per day.
    max_daily_counts = [
        F.max(f"{feed}_entries").over(Window.partitionBy("city")) for feed in FEEDS
    ]
    return daily_df.withColumn("in_star", least(*max_daily_counts) > 0)


def _count_by_hour(entries_df: DataFrame) -> DataFrame:
    """Count rows per city and hour, with one count column per feed."""
    return entries_df.groupBy("city", "hour").agg(
        *[count_if(col("feed") == feed).alias(feed) for feed in FEEDS]
    )


def find_gaps(weather_log: DataFrame, pollution_log: DataFrame) -> DataFrame:
    """Find intervals of missing hours between two hours that have data, per feed and city."""
    timestamped_df = union_feed_logs(weather_log, pollution_log).filter(isnotnull("dt"))
    covered_hours_df = timestamped_df.select(
        "feed", "city", floor_to_hour("dt").alias("hour")
    ).distinct()
    return (
        covered_hours_df.withColumn(
            "next_hour",
            lead("hour").over(Window.partitionBy("city", "feed").orderBy("hour")),
        )
        .filter(col("next_hour") > col("hour") + HOUR)
        .select(
            "feed",
            "city",
            epoch_to_timestamp(col("hour") + HOUR).alias("gap_start"),
            epoch_to_timestamp("next_hour").alias("gap_end"),
            ((col("next_hour") - col("hour")) / HOUR - 1)
            .cast("bigint")
            .alias("missing_hours"),
        )
    )


def measure_delays(
    weather_log: DataFrame, pollution_log: DataFrame, late_after_seconds: int = HOUR
) -> DataFrame:
    """Compute ingestion delay in seconds and count late and out-of-order entries, per feed and ingest date."""
    timestamped_df = union_feed_logs(weather_log, pollution_log).filter(isnotnull("dt"))
    entries_df = deduplicate_entries(
        timestamped_df, "feed", "city", "dt", "ingested_at"
    )
    return (
        with_preceding_max(
            entries_df, ["city", "feed"], ["entry_id"], "dt", "newest_before"
        )
        .withColumn("delay", timestamp_to_epoch("ingested_at") - col("dt"))
        .groupBy("feed", col("ingested_at").cast("date").alias("ingest_date"))
        .agg(
            count("*").alias("entries"),
            count_if(col("delay") > late_after_seconds).alias("late_entries"),
            count_if(col("dt") < col("newest_before")).alias("out_of_order"),
            avg("delay").alias("mean_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def profile_measures(weather_log: DataFrame, pollution_log: DataFrame) -> DataFrame:
    """Count null and out-of-range values and compute the min and max of valid ones, per feed, city and measure."""
    weather_profile_df = _profile(
        observations(weather_log), WEATHER, [*MAIN_MEASURES.names, "visibility"]
    )
    return weather_profile_df.union(
        _profile(extract_first_readings(pollution_log), POLLUTION, ["aqi", *POLLUTANTS])
    )


def _profile(entries_df: DataFrame, feed: str, measures: Sequence[str]) -> DataFrame:
    def summarize_measure(measure: str) -> Column:
        is_in_range = col(measure).between(
            *POSSIBLE_RANGES.get(measure, (0, float("inf")))
        )
        valid_value = when(is_in_range, col(measure).cast("double"))
        return struct(
            lit(measure).alias("measure"),
            count("*").alias("entries"),
            count_if(isnull(measure)).alias("missing"),
            count_if(~is_in_range).alias("impossible"),
            F.min(valid_value).alias("lowest"),
            F.max(valid_value).alias("highest"),
        )

    return (
        deduplicate_entries(entries_df, "city", *measures)
        .groupBy("city")
        .agg(array(*map(summarize_measure, measures)).alias("summaries"))
        .select(lit(feed).alias("feed"), "city", inline("summaries"))
    )


def find_stale_readings(
    pollution_log: DataFrame, min_seconds: int = HOUR, min_components: int = 4
) -> DataFrame:
    """Find periods of at least ``min_seconds`` in which a city's pollutant values repeated under new timestamps.

    Shorter periods are expected because the feed updates hourly. Nulls and "not measured" sentinels repeat for other
    reasons, so readings with fewer than ``min_components`` valid values are ignored and never start or end a period.
    """
    valid_component_count = sum(
        null_if_negative(pollutant).isNotNull().cast("int") for pollutant in POLLUTANTS
    )
    valid_df = extract_first_readings(pollution_log).filter(
        isnotnull("dt") & (valid_component_count >= min_components)
    )
    deduplicated_df = last_by_key(
        valid_df.select("dt", "city", "entry_id", *POLLUTANTS),
        ["dt", "city"],
        ["entry_id"],
    )
    duration_seconds = col("run_end") - col("run_start")
    return (
        collapse_runs(deduplicated_df, ["city"], ["dt"], POLLUTANTS)
        .filter(duration_seconds >= min_seconds)
        .select(
            "city",
            epoch_to_timestamp("run_start").alias("stuck_since"),
            epoch_to_timestamp("run_end").alias("last_seen_at"),
            (duration_seconds / HOUR).alias("stuck_hours"),
            epoch_to_timestamp("next_start").alias("changed_at"),
            col("run_rows").alias("readings"),
            "pm2_5",
        )
    )


def join_feeds_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-city fan-out of the star schema's join on city, and how many pairs fall in the same hour."""
    return count_city_pairs(*Inputs(spark, data_dir).logs())


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the logs per city and day to reveal partially ingested polls and cities missing from the star."""
    return reconcile(*Inputs(spark, data_dir).logs())


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in hourly coverage per feed and city. Missed polls are never backfilled."""
    return find_gaps(*Inputs(spark, data_dir).logs())


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion delays and out-of-order counts for each feed."""
    return measure_delays(*Inputs(spark, data_dir).logs())


def measure_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts, out-of-range counts and the observed range of valid values per city and measure."""
    return profile_measures(*Inputs(spark, data_dir).logs())


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods of an hour or more in which the pollution feed repeated a city's values under new timestamps."""
    return find_stale_readings(Inputs(spark, data_dir).log(POLLUTION))
