"""Interfaces for the geocoding and feed APIs, with implementations that replay recorded responses."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from airstar.functions.json_text import validate_json
from airstar.operators.joins import join_null_safe

HTTP_OK = 200


def body_verdict(shape: str, prefix: str = "") -> Column:
    """Return the ``validate_json`` result for a response's ``body``, or null unless its ``http_status`` is 200."""
    return when(
        col(f"{prefix}http_status") == HTTP_OK,
        validate_json(col(f"{prefix}body"), shape),
    )


class Geocoder(Protocol):
    def geocode(self, cities: DataFrame) -> DataFrame:
        """Return responses for distinct ``city`` values, as ``schemas.GEOCODE_RESPONSES``.

        Failed requests are included. A request may have zero or more responses; the last one takes precedence.
        """


class Feeds(Protocol):
    def poll(self, locations: DataFrame) -> DataFrame:
        """Return both feeds' responses for distinct ``lat`` and ``lon`` pairs, as ``schemas.FEED_RESPONSES``."""


@dataclass(frozen=True)
class RecordedGeocoder:
    responses: DataFrame

    def geocode(self, cities: DataFrame) -> DataFrame:
        return join_null_safe(self.responses, cities, ["city"], "left_semi")


@dataclass(frozen=True)
class RecordedFeeds:
    """Replays every recorded run for the requested locations."""

    responses: DataFrame

    def poll(self, locations: DataFrame) -> DataFrame:
        return join_null_safe(self.responses, locations, ["lat", "lon"], "left_semi")
