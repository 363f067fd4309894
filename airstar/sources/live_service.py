"""HTTP client for the live service. Requests are sent from the executors."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, xxhash64

from airstar.functions.urls import build_feed_urls, build_geocode_url
from airstar.runtime import materialize, pickle_by_value
from airstar.schemas import HTTP_RESPONSE, FEED_RESPONSES, GEOCODE_RESPONSES, struct

# Query parameter for the access key, and the rate-limiting delay after each geocoding request.
ACCESS_KEY_PARAMETER = "appid"
LOOKUP_PAUSE_SECONDS = 0.2

TIMEOUT_SECONDS = 10

Transport = Callable[[str], tuple[int, str]]


def http_get(url: str) -> tuple[int, str]:
    """Send a GET request and return the status and body. Raises only if no response is received."""
    try:
        response = urlopen(url, timeout=TIMEOUT_SECONDS)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class LiveService:
    """HTTP implementation of both ``Geocoder`` and ``Feeds``.

    Requests are partitioned across ``connections`` tasks that each send sequentially, which limits load on the service
    regardless of cluster size. Responses are materialized eagerly, so requests are only resent when a task is retried.
    Polls are keyed by the current UTC hour, so rerunning within the same hour does not ingest duplicates.
    """

    base_url: str
    access_key: str = field(repr=False)
    connections: int = 1
    lookup_pause: float = LOOKUP_PAUSE_SECONDS
    transport: Transport = http_get
    clock: Callable[[], datetime] = utc_now

    def __post_init__(self) -> None:
        if not self.access_key:
            raise ValueError("The live service needs an access key.")

    def geocode(self, cities: DataFrame) -> DataFrame:
        requests_df = cities.select(
            "city", build_geocode_url(self.base_url, col("city")).alias("url")
        )
        return self._ask(requests_df, self.lookup_pause).select(
            *GEOCODE_RESPONSES.names
        )

    def poll(self, places: DataFrame) -> DataFrame:
        urls = build_feed_urls(self.base_url, col("lat"), col("lon"))
        requests_df = places.select("lat", "lon", explode(urls).alias("feed", "url"))
        run_at = lit(f"{self.clock():%Y-%m-%d %H}:00:00").cast("timestamp_ntz")
        return (
            self._ask(requests_df, pause=0)
            .withColumn("run_at", run_at)
            .select(*FEED_RESPONSES.names)
        )

    def _ask(self, requests_df: DataFrame, pause: float) -> DataFrame:
        key = urlencode({ACCESS_KEY_PARAMETER: self.access_key})
        send = partial(
            pickle_by_value(_send_requests),
            transport=self.transport,
            key=key,
            pause=pause,
        )
        responses_df = requests_df.repartition(self.connections).mapInArrow(
            send, struct(requests_df.schema, HTTP_RESPONSE)
        )
        return materialize(
            responses_df.withColumn("response_id", xxhash64("url", "received_at"))
        )


def _send_requests(
    batches: Iterator[pa.RecordBatch], transport: Transport, key: str, pause: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        timestamps, statuses, bodies = [], [], []
        for url in batch["url"].to_pylist():
            try:
                status, body = transport(f"{url}&{key}")
            except (OSError, HTTPException):
                status, body = None, None
            timestamps.append(utc_now())
            statuses.append(status)
            bodies.append(body)
            time.sleep(pause)
        yield (
            batch.append_column("received_at", pa.array(timestamps, pa.timestamp("us")))
            .append_column("http_status", pa.array(statuses, pa.int32()))
            .append_column("body", pa.array(bodies, pa.string()))
        )
