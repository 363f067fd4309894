"""Schemas for the feed payloads, raw logs, and fact and dimension tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas``, followed by the keyword arguments as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


WEATHER, POLLUTION = "weather", "pollution"
FEEDS = (WEATHER, POLLUTION)

# Raw API payloads. Temperatures are in kelvin, pressures in hPa, components in µg/m³, times in Unix seconds.
MAIN_MEASURES = struct(
    temp=DOUBLE,
    feels_like=DOUBLE,
    temp_min=DOUBLE,
    temp_max=DOUBLE,
    pressure=BIGINT,
    humidity=BIGINT,
    sea_level=BIGINT,
    grnd_level=BIGINT,
)
POLLUTANTS = ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")
COORDINATES = struct(lon=DOUBLE, lat=DOUBLE)
WEATHER_PAYLOAD = struct(
    coord=COORDINATES,
    weather=ArrayType(struct(id=BIGINT, main=STRING, description=STRING, icon=STRING)),
    base=STRING,
    main=MAIN_MEASURES,
    visibility=BIGINT,
    dt=BIGINT,
    sys=struct(country=STRING, sunrise=BIGINT, sunset=BIGINT),
    timezone=BIGINT,
)
POLLUTION_PAYLOAD = struct(
    coord=COORDINATES,
    list=ArrayType(
        struct(
            dt=BIGINT,
            main=struct(aqi=BIGINT),
            components=struct(**dict.fromkeys(POLLUTANTS, DOUBLE)),
        )
    ),
)
PAYLOAD_SCHEMAS = {WEATHER: WEATHER_PAYLOAD, POLLUTION: POLLUTION_PAYLOAD}

# Measures are selected by flattened column name prefix, so a measure added to a feed becomes a new column.
MEASURE_PREFIXES = {WEATHER: "main", POLLUTION: "pollution"}

ENVELOPE = struct(entry_id=BIGINT, city=STRING, city_pos=BIGINT, ingested_at=TIMESTAMP)
LOG_SCHEMAS = {
    feed: struct(ENVELOPE, payload=payload) for feed, payload in PAYLOAD_SCHEMAS.items()
}

# Sort order that defines "first seen": position in the city list, then arrival order.
LOG_ORDER = ("city_pos", "entry_id")

CITY_LIST = struct(city_pos=BIGINT, city=STRING)
HTTP_RESPONSE = struct(received_at=TIMESTAMP, http_status=INT, body=STRING)
GEOCODE_RESPONSES = struct(struct(response_id=BIGINT, city=STRING), HTTP_RESPONSE)
FEED_RESPONSES = struct(
    struct(response_id=BIGINT, run_at=TIMESTAMP, feed=STRING, lat=DOUBLE, lon=DOUBLE),
    HTTP_RESPONSE,
)
LOG_FILES = struct(file_id=BIGINT, feed=STRING, file_text=STRING)
STAGED_FILES = struct(
    file_id=BIGINT, batch_id=BIGINT, target_table=STRING, file_text=STRING
)
FLAT_FILES = struct(file_id=BIGINT, table_name=STRING, file_text=STRING)

# A poll is one run's requests to both feeds for one location.
POLL_KEY = ("run_at", "lat", "lon")


@dataclass(frozen=True, eq=False)
class StarTable:
    """A star schema table. The first column is its surrogate key."""

    name: str
    schema: StructType

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def attributes(self) -> list[str]:
        return self.schema.names[1:]


@dataclass(frozen=True, eq=False)
class Dimension(StarTable):
    natural_key: str


@dataclass(frozen=True, eq=False)
class Fact(StarTable):
    foreign_keys: Mapping[str, Dimension]


DATE_DIM = Dimension(
    "date_dim",
    struct(
        date_sk=BIGINT,
        date_time=TIMESTAMP,
        date=DATE,
        year=INT,
        month=INT,
        day=INT,
        weekday=STRING,
        hour=INT,
        is_weekend=BOOLEAN,
    ),
    natural_key="date_time",
)
WEATHER_DIM = Dimension(
    "weather_dim",
    struct(
        weather_sk=BIGINT,
        weather_id=BIGINT,
        weather_main=STRING,
        weather_description=STRING,
        weather_icon=STRING,
    ),
    natural_key="weather_id",
)
LOCATION_DIM = Dimension(
    "location_dim",
    struct(
        location_sk=BIGINT,
        city=STRING,
        sys_country=STRING,
        coord_lon=DOUBLE,
        coord_lat=DOUBLE,
        timezone=BIGINT,
        base=STRING,
    ),
    natural_key="city",
)
WEATHER_FACT = Fact(
    "weather_fact",
    struct(
        weather_fact_sk=BIGINT,
        weather_sk=BIGINT,
        location_sk=BIGINT,
        date_sk=BIGINT,
        sunrise_date_sk=BIGINT,
        sunset_date_sk=BIGINT,
        **{f"main_{measure.name}": measure.dataType for measure in MAIN_MEASURES},
        visibility=BIGINT,
    ),
    foreign_keys={
        "weather_sk": WEATHER_DIM,
        "location_sk": LOCATION_DIM,
        "date_sk": DATE_DIM,
        "sunrise_date_sk": DATE_DIM,
        "sunset_date_sk": DATE_DIM,
    },
)
POLLUTANTS_FACT = Fact(
    "pollutants_fact",
    struct(
        pollutants_sk=BIGINT,
        location_sk=BIGINT,
        weather_sk=BIGINT,
        date_sk=BIGINT,
        pollution_main_aqi=BIGINT,
        **{f"pollution_components_{pollutant}": DOUBLE for pollutant in POLLUTANTS},
    ),
    foreign_keys={
        "location_sk": LOCATION_DIM,
        "weather_sk": WEATHER_DIM,
        "date_sk": DATE_DIM,
    },
)
DIMENSIONS = (DATE_DIM, WEATHER_DIM, LOCATION_DIM)
FACTS = (WEATHER_FACT, POLLUTANTS_FACT)
STAR_TABLES = DIMENSIONS + FACTS
