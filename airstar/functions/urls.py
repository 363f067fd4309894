"""Request URL builders. URLs omit the API key to keep it out of query plans, tables and logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    format_string,
    lit,
    map_from_arrays,
    url_encode,
)

# API endpoints.
GEOCODE_PATH = "/geo/1.0/direct"
FEED_PATHS = {"weather": "/data/2.5/weather", "pollution": "/data/2.5/air_pollution"}

COORDINATE_DECIMAL_PLACES = 7


def build_geocode_url(base_url: str, city: Column) -> Column:
    """Build the geocoding URL that looks up a city by its exact name."""
    return concat(lit(f"{base_url}{GEOCODE_PATH}?q="), url_encode(city))


def build_feed_urls(base_url: str, lat: Column, lon: Column) -> Column:
    """Build a map from feed name to the URL for its current readings at the given coordinates."""
    query = concat(
        lit("?lat="), _format_coordinate(lat), lit("&lon="), _format_coordinate(lon)
    )
    urls = [concat(lit(base_url + path), query) for path in FEED_PATHS.values()]
    return map_from_arrays(lit(list(FEED_PATHS)), array(*urls))


def _format_coordinate(coordinate: Column) -> Column:
    # Round first so that a tiny negative coordinate is not formatted as negative zero.
    return format_string(
        f"%.{COORDINATE_DECIMAL_PLACES}f",
        F.round(coordinate, COORDINATE_DECIMAL_PLACES),
    )
