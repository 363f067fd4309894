"""Service health metrics. The extract job skips failed requests and trusts responses, so issues only surface here."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from airstar.functions.geo import distance_km
from airstar.functions.json_text import ARRAY, OBJECT, VALID
from airstar.functions.times import (
    epoch_to_timestamp,
    floor_to_hour,
    timestamp_to_epoch,
)
from airstar.operators.dedup import first_by_key
from airstar.operators.joins import join_null_safe
from airstar.plans.extract import with_first_hit
from airstar.runtime import materialize
from airstar.sources.inputs import Inputs
from airstar.sources.service import HTTP_OK, body_verdict

HTTP_TOO_MANY_REQUESTS = 429


def count_outcomes(
    geocode_responses: DataFrame, feed_responses: DataFrame
) -> DataFrame:
    """Count requests by outcome for each endpoint and hour received."""
    response_cols = ["received_at", "http_status"]
    geocode_df = geocode_responses.select(
        lit("geocode"), *response_cols, body_verdict(ARRAY)
    )
    feed_df = feed_responses.select("feed", *response_cols, body_verdict(OBJECT))
    status = col("http_status")
    verdict = col("verdict")
    return (
        geocode_df.union(feed_df)
        .toDF("endpoint", *response_cols, "verdict")
        .groupBy(
            "endpoint",
            epoch_to_timestamp(floor_to_hour(timestamp_to_epoch("received_at"))).alias(
                "date_time"
            ),
        )
        .agg(
            count("*").alias("requests"),
            count_if(verdict == VALID).alias("answered"),
            count_if(verdict != VALID).alias("unreadable"),
            count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
            count_if(~status.isin(HTTP_OK, HTTP_TOO_MANY_REQUESTS)).alias("refused"),
            count_if(status.isNull()).alias("timed_out"),
        )
    )


def measure_geocode_drift(geocode_responses: DataFrame) -> DataFrame:
    """Return cities geocoded to multiple locations, with the maximum distance from the first location."""
    # Materialize before filtering; otherwise predicate pushdown makes Spark parse each body again.
    locations_df = materialize(
        with_first_hit(geocode_responses)
        .groupBy("city", "lat", "lon")
        .agg(F.min("response_id").alias("response_id"), count("*").alias("answers"))
    ).dropna()
    first_location_df = first_by_key(
        locations_df, ["city"], ["response_id"]
    ).selectExpr("city", "lat AS first_lat", "lon AS first_lon")
    return (
        join_null_safe(locations_df, first_location_df, ["city"])
        .groupBy("city", "first_lat", "first_lon")
        .agg(
            F.sum("answers").alias("answers"),
            count("*").alias("places"),
            F.max(distance_km("lat", "lon", "first_lat", "first_lon")).alias(
                "max_shift_km"
            ),
        )
        .filter("places > 1")
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answered, unreadable, throttled, refused and timed-out requests per endpoint and hour."""
    inputs = Inputs(spark, data_dir)
    return count_outcomes(inputs.geocode_responses(), inputs.feed_responses())


def geocode_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities whose geocoded coordinates changed between runs, so their time series mix several locations."""
    return measure_geocode_drift(Inputs(spark, data_dir).geocode_responses())
