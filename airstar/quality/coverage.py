"""Estimate each feed's geographic and temporal coverage from compact daily summaries.

Distinct counts are not additive across days, but HyperLogLog sketches are mergeable. Each day is aggregated once, and
longer periods are rolled up from the daily summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    trunc,
    xxhash64,
)

from airstar.analytics.series import union_feed_logs
from airstar.functions.times import epoch_to_date, floor_to_hour
from airstar.runtime import run_folder
from airstar.sources.inputs import Inputs
from airstar.sources.tables import SnapshotTable

# 2**14 registers take 16 KB at most and have a standard error of 0.8 percent.
SKETCH_LOG_SIZE = 14


def summarize_coverage(weather_log: DataFrame, pollution_log: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of distinct cities and city-hours per feed and UTC date."""
    return (
        union_feed_logs(weather_log, pollution_log)
        .filter(isnotnull("dt"))
        .select(
            "feed",
            epoch_to_date("dt").alias("date"),
            xxhash64("city").alias("cities"),
            xxhash64("city", floor_to_hour("dt")).alias("city_hours"),
        )
        .groupBy("feed", "date")
        .agg(
            count("*").alias("log_rows"),
            *[
                hll_sketch_agg(name, SKETCH_LOG_SIZE).alias(name)
                for name in ("cities", "city_hours")
            ],
        )
    )


def report_coverage(summaries_df: DataFrame) -> DataFrame:
    """Roll up the daily summaries into coverage estimates per feed at day, month and total grain."""
    rollup_level = bit_count(grouping_id())
    return (
        summaries_df.withColumns({"month": trunc("date", "month"), "day": col("date")})
        .groupingSets(
            [["feed", "month", "day"], ["feed", "month"], ["feed"]],
            "feed",
            "month",
            "day",
        )
        .agg(
            get(lit(["day", "month", "total"]), rollup_level).alias("grain"),
            coalesce("day", "month", F.min("date")).alias("period_start"),
            F.sum("log_rows").alias("log_rows"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("cities", "city_hours")
            ],
        )
        .drop("month", "day")
    )


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summaries and use them to estimate distinct cities and city-hours per day, month and overall."""
    summaries_df = summarize_coverage(*Inputs(spark, data_dir).logs())
    snapshot = SnapshotTable(
        spark, run_folder(spark, "approx_coverage_counts"), summaries_df.schema
    )
    snapshot.replace(summaries_df)
    return report_coverage(snapshot.read())
