"""Migrate historical data from a single-machine setup: five star schema CSV files and one JSON log file per feed."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from airstar.functions.csv_text import parse_field
from airstar.functions.json_text import decode_json
from airstar.operators.columns import (
    create_empty_df,
    move_keys_to_front,
    with_missing_columns,
)
from airstar.operators.ordered import assign_surrogate_keys
from airstar.plans.schema_drift import encode_column_name
from airstar.schemas import (
    DOUBLE,
    LOG_SCHEMAS,
    PAYLOAD_SCHEMAS,
    POLLUTANTS_FACT,
    STAR_TABLES,
    StarTable,
)
from airstar.sources.filesystem import FileSystem
from airstar.sources.formats import CSV
from airstar.sources.inputs import write_data_folder
from airstar.sources.keyed_logs import (
    FILE_ORDER,
    FileRegistry,
    parse_log_files,
    scan_log_files,
)
from airstar.sources.quarantine import Quarantine


def header_to_column_name(header: str, table: StarTable) -> str:
    """Map a CSV header to its column name, adding the pollutant measure prefix that older files omit."""
    lacks_prefix = table is POLLUTANTS_FACT and (
        header == "main_aqi" or header.startswith("components_")
    )
    return encode_column_name(
        unquote(f"pollution_{header}" if lacks_prefix else header)
    )


def decode_entries(entries_df: DataFrame, feed: str) -> DataFrame:
    """Filter parsed log entries to one feed and decode their JSON into a ``payload`` column."""
    payload = decode_json(col("payload_json"), PAYLOAD_SCHEMAS[feed])
    return entries_df.filter(col("feed") == feed).withColumn("payload", payload)


def as_raw_log(entries_df: DataFrame, feed: str) -> DataFrame:
    """Convert decoded entries to a raw log with IDs from 0 in file order, retaining the full ``payload_json``."""
    id_column, *other_columns = LOG_SCHEMAS[feed].names
    return assign_surrogate_keys(
        entries_df, id_column, FILE_ORDER, keep=[*other_columns, "payload_json"]
    )


def scan_csv_if_exists(spark: SparkSession, path: str, table: StarTable) -> DataFrame:
    """Read a star table from a CSV of any size, or return an empty DataFrame if the path does not exist.

    Columns are matched by header name. Missing columns are null, unknown columns are treated as extra measures, and a
    value that cannot be parsed as its column's type fails the read.
    """
    if not FileSystem(spark, path).exists(path):
        return create_empty_df(spark, table.schema)
    types = {field.name: field.dataType for field in table.schema}

    def parse_column(header: str) -> Column:
        name = header_to_column_name(header, table)
        field = col(f"`{header}`")
        parse_error = raise_error(
            concat(lit(f"{table.name}.{name} cannot hold "), field)
        )
        return coalesce(
            parse_field(field, types.get(name, DOUBLE)), when(field != "", parse_error)
        ).alias(name)

    raw_df = spark.read.options(**CSV.DIALECT).csv(
        path, mode="FAILFAST", enforceSchema=False
    )
    typed_df = raw_df.select(*map(parse_column, raw_df.columns))
    return move_keys_to_front(
        with_missing_columns(typed_df, table.schema), table.schema.names
    )


def migrate(
    spark: SparkSession, csv_dir: str, log_paths: Mapping[str, str], data_dir: str
) -> None:
    """Create a data directory from ``csv_dir/TABLE.csv`` and each feed's JSON log files, preserving all keys.

    The directory can be queried directly or used as the base of a ``Lake``. Malformed log files are quarantined there.
    Rerunning after an interruption writes the tables that are still missing.
    """
    tables = {
        f"stored_{table.name}": scan_csv_if_exists(
            spark, f"{csv_dir}/{table.name}.csv", table
        )
        for table in STAR_TABLES
    }
    for feed, path in log_paths.items():
        files_df = FileRegistry(spark, f"{data_dir}/imported_files").identify(
            scan_log_files(spark.read, path, feed)
        )
        parsed = parse_log_files(files_df)
        Quarantine(spark, f"{data_dir}/quarantine").add(parsed.unreadable)
        tables[f"{feed}_log"] = as_raw_log(decode_entries(parsed.entries, feed), feed)
    write_data_folder(spark, data_dir, tables)
