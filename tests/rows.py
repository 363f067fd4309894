"""Helpers for building small test input tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airstar import schemas

STAR_COLUMNS = {
    field.name: field.dataType
    for table in schemas.STAR_TABLES
    for field in table.schema
}
TABLE_SCHEMAS = {
    "city_list": schemas.CITY_LIST,
    "geocode_responses": schemas.GEOCODE_RESPONSES,
    "feed_responses": schemas.FEED_RESPONSES,
    "log_files": schemas.LOG_FILES,
    "staged_files": schemas.STAGED_FILES,
    **{f"{feed}_log": schema for feed, schema in schemas.LOG_SCHEMAS.items()},
    **{f"stored_{table.name}": table.schema for table in schemas.STAR_TABLES},
    **{
        f"shifted_{fact.name}": schemas.struct(fact.schema, run_at=schemas.TIMESTAMP)
        for fact in schemas.FACTS
    },
    "flat_files": schemas.FLAT_FILES,
    "warehouse_rows": schemas.struct(table_name=schemas.STRING, **STAR_COLUMNS),
}

HOUR = 3600

# Midnight UTC on a Sunday when daylight saving time starts in New York (clocks jump from 02:00 to 03:00).
START = 1741478400


def from_epoch(seconds: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def arrow_table(schema: StructType, rows: Sequence[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write the input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_entry(
    entry_id: int, city: str, payload: dict | None, city_pos: int = 0
) -> dict:
    return {
        "entry_id": entry_id,
        "city": city,
        "city_pos": city_pos,
        "ingested_at": from_epoch(START),
        "payload": payload,
    }


def make_observation(
    dt: int | None = START,
    condition: int | None = 1,
    temp: float = 280.0,
    **fields: object,
) -> dict:
    return {"dt": dt, "weather": [{"id": condition}], "main": {"temp": temp}, **fields}


def make_reading(
    dt: int | None = START, aqi: int | None = 2, **components: float | None
) -> dict:
    return {
        "list": [
            {
                "dt": dt,
                "main": {"aqi": aqi},
                "components": {"pm2_5": 10.0, **components},
            }
        ]
    }


def weather_log(spark: SparkSession, *entries: dict) -> DataFrame:
    return make_df(spark, TABLE_SCHEMAS["weather_log"], entries)


def pollution_log(spark: SparkSession, *entries: dict) -> DataFrame:
    return make_df(spark, TABLE_SCHEMAS["pollution_log"], entries)


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
