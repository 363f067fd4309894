"""The extract job: geocode the listed cities, poll both feeds, and append complete polls to the raw logs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get, isnotnull, lit, struct, when
from pyspark.sql.types import ArrayType

from airstar.functions.json_text import ARRAY, OBJECT, VALID, decode_json
from airstar.functions.urls import build_feed_urls, build_geocode_url
from airstar.operators.columns import union_by_name
from airstar.operators.dedup import last_by_key
from airstar.operators.joins import join_null_safe, anti_join_null_safe
from airstar.runtime import run_concurrently, materialize, run_folder
from airstar.schemas import COORDINATES, FEEDS, GEOCODE_RESPONSES, POLL_KEY
from airstar.sources.inputs import Inputs
from airstar.sources.quarantine import Quarantine, to_quarantine_schema
from airstar.sources.raw_logs import RawLogs
from airstar.sources.service import (
    HTTP_OK,
    Feeds,
    Geocoder,
    RecordedFeeds,
    RecordedGeocoder,
    body_verdict,
)
from airstar.sources.tables import AppendTable

# Request tables use this reserved host name, so they can be shared without pointing to a real service.
PLACEHOLDER_URL = "https://feeds.invalid"


def geocode_cities(city_list: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Geocode each distinct city once, using the first result of its latest response.

    A failed or empty lookup leaves the coordinates null and does not fail the job.
    """
    cities = city_list.groupBy("city").agg(F.min("city_pos").alias("city_pos"))
    responses = last_by_key(
        geocoder.geocode(cities.select("city")), ["city"], ["response_id"]
    )
    return with_first_hit(cities.join(responses, "city", "left"))


def with_first_hit(responses: DataFrame) -> DataFrame:
    """Add ``verdict``, the first result's ``lat`` and ``lon``, and a ``located`` flag to geocoder responses."""
    first_hit = when(
        col("verdict") == VALID,
        get(decode_json(col("body"), ArrayType(COORDINATES)), 0),
    )
    return (
        responses.withColumn("verdict", body_verdict(ARRAY))
        .withColumn("hit", first_hit)
        .withColumns({"lat": col("hit.lat"), "lon": col("hit.lon")})
        .withColumn("located", isnotnull("lat") & isnotnull("lon"))
        .drop("hit")
    )


class CachingGeocoder:
    """Caches successful responses at ``path`` and calls ``geocoder`` only on cache misses.

    Lookups are rate limited, so a long city list cannot be geocoded every hour. Cached coordinates never expire.
    """

    def __init__(self, spark: SparkSession, geocoder: Geocoder, path: str):
        self.geocoder = geocoder
        self.located = AppendTable(spark, path, GEOCODE_RESPONSES)

    def geocode(self, cities: DataFrame) -> DataFrame:
        cached = self.located.read()
        responses = self.geocoder.geocode(anti_join_null_safe(cities, cached, ["city"]))
        latest = materialize(last_by_key(responses, ["city"], ["response_id"]))
        self.located.append(with_first_hit(latest).filter("located"))
        return RecordedGeocoder(cached).geocode(cities).unionByName(latest)


def distinct_coordinates(df: DataFrame) -> DataFrame:
    """Return the distinct non-null coordinate pairs, so cities with the same coordinates share their requests."""
    return (
        df.select("lat", "lon").filter("lat IS NOT NULL AND lon IS NOT NULL").distinct()
    )


def pair_responses(responses: DataFrame) -> DataFrame:
    """Pivot to one row per run and location, with each feed's latest response as a struct and a ``responses`` count."""
    response = struct("response_id", "received_at", "http_status", "body")
    latest_responses = [
        F.max(when(col("feed") == feed, response)).alias(feed) for feed in FEEDS
    ]
    return responses.groupBy(*POLL_KEY).agg(
        *latest_responses, count("*").alias("responses")
    )


def poll_outcomes(responses: DataFrame) -> DataFrame:
    """Return both statuses and bodies per poll, from recorded responses or any ``Feeds.poll``, such as the live one."""
    response_columns = [
        col(f"{feed}.{field}").alias(f"{feed}_{suffix}")
        for feed in FEEDS
        for field, suffix in (("http_status", "status"), ("body", "body"))
    ]
    polls = pair_responses(responses.dropna(subset=POLL_KEY)).select(
        *POLL_KEY, *response_columns, "responses"
    )
    is_complete = col("weather_status").eqNullSafe(HTTP_OK) & col(
        "pollution_status"
    ).eqNullSafe(HTTP_OK)
    return polls.withColumn("complete", is_complete)


def extract(
    city_list: DataFrame,
    geocoder: Geocoder,
    feeds: Feeds,
    logs: RawLogs,
    quarantine: Quarantine,
) -> DataFrame:
    """Append each poll to both logs if both feeds returned HTTP 200 with a JSON object, and otherwise to neither.

    Malformed bodies are quarantined. Previously ingested polls are skipped, so the job is idempotent.
    Returns the ``city`` and ``run_at`` of the complete polls, including those previously ingested.
    """
    cities = materialize(geocode_cities(city_list, geocoder))
    verdicts = {
        f"{feed}_verdict": body_verdict(OBJECT, prefix=f"{feed}.") for feed in FEEDS
    }
    polls = materialize(
        pair_responses(feeds.poll(distinct_coordinates(cities))).withColumns(verdicts)
    )

    valid_df = polls.filter(
        (col("weather_verdict") == VALID) & (col("pollution_verdict") == VALID)
    )
    batch = join_null_safe(
        valid_df,
        cities.filter("located").select("city", "city_pos", "lat", "lon"),
        ["lat", "lon"],
    )
    bodies = [
        to_quarantine_schema(
            cities, "geocode_responses", "response_id", "verdict", "body"
        )
    ]
    bodies += [
        to_quarantine_schema(
            polls,
            "feed_responses",
            f"{feed}.response_id",
            f"{feed}_verdict",
            f"{feed}.body",
        )
        for feed in FEEDS
    ]
    invalid_df = union_by_name(bodies).filter(col("verdict") != VALID)
    run_concurrently(
        logs.spark, [partial(logs.append, batch), partial(quarantine.add, invalid_df)]
    )
    return batch.select("city", "run_at")


def load_recorded_service(inputs: Inputs) -> tuple[RecordedGeocoder, RecordedFeeds]:
    """Return a geocoder and feeds that replay the responses recorded in a data folder."""
    return RecordedGeocoder(inputs.geocode_responses()), RecordedFeeds(
        inputs.feed_responses()
    )


def list_landed_polls(logs: RawLogs) -> DataFrame:
    """Return the entries of both logs with their raw JSON payloads."""
    return union_by_name(
        logs.read(feed).select(
            lit(feed).alias("feed"),
            "city",
            "run_at",
            "city_pos",
            "ingested_at",
            "payload_json",
        )
        for feed in FEEDS
    )


def geocode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed city with its coordinates, if found, and the HTTP status of its lookup."""
    inputs = Inputs(spark, data_dir)
    cities = geocode_cities(
        inputs.city_list(), RecordedGeocoder(inputs.geocode_responses())
    )
    return cities.select("city", "city_pos", "http_status", "lat", "lon", "located")


def format_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a run's distinct request URLs for the listed cities and polled locations, without the API key."""
    inputs = Inputs(spark, data_dir)
    geocode_urls = inputs.city_list().select(
        build_geocode_url(PLACEHOLDER_URL, col("city")).alias("url"),
        lit("geocode").alias("endpoint"),
    )
    feed_urls = distinct_coordinates(inputs.feed_responses()).select(
        explode(build_feed_urls(PLACEHOLDER_URL, col("lat"), col("lon"))).alias(
            "endpoint", "url"
        )
    )
    return geocode_urls.unionByName(feed_urls).distinct()


def poll_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both feeds' responses in one row per run and location. A poll is complete if both have status 200."""
    return poll_outcomes(Inputs(spark, data_dir).feed_responses())


def extract_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job against the recorded service, write new raw logs, and return their entries."""
    inputs = Inputs(spark, data_dir)
    run_dir = run_folder(spark, "extract_polls")
    logs = RawLogs(spark, f"{run_dir}/logs")
    extract(
        inputs.city_list(),
        *load_recorded_service(inputs),
        logs,
        Quarantine(spark, f"{run_dir}/quarantine"),
    )
    return list_landed_polls(logs)
