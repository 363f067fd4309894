"""Migrate a star schema stored as CSV files and its logs stored as JSON files, or refresh it as CSV.

Each input file is a row with the ``schemas.FLAT_FILES`` schema. Surrogate keys apply across all files and are never
changed. Invalid input is quarantined unmodified.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    substring_index,
    transform,
    when,
)

from airstar.functions.times import epoch_to_timestamp
from airstar.operators.columns import columns_except, union_by_name
from airstar.operators.joins import join_lookup
from airstar.plans.dimensions import build_new_members
from airstar.plans.entries import FeedEntries
from airstar.plans.facts import FACT_BUILDERS
from airstar.plans.migrate import as_raw_log, decode_entries, header_to_column_name
from airstar.plans.normalize import READING_TIME, flatten_pollution, flatten_weather
from airstar.plans.publish import write_csv_snapshot
from airstar.plans.transform import list_star
from airstar.plans.widening import wide_entries
from airstar.runtime import (
    run_concurrently,
    map_concurrently,
    materialize_as_table,
    run_folder,
)
from airstar.schemas import (
    DIMENSIONS,
    DOUBLE,
    FACTS,
    FEEDS,
    POLLUTION,
    STAR_TABLES,
    WEATHER,
    StarTable,
    struct,
)
from airstar.sources.formats import CSV
from airstar.sources.inputs import Inputs, write_data_folder
from airstar.sources.keyed_logs import FILE_ORDER, parse_log_files
from airstar.sources.quarantine import Quarantine, to_quarantine_schema
from airstar.sources.staged_csv import header_names, lines_by_name
from airstar.sources.star_store import Star
from airstar.sources.tables import SnapshotTable

_SOURCE = "flat_files"


@dataclass(frozen=True)
class FlatFileDataset:
    """The typed star schema tables, and each feed's entries with their decoded ``payload``."""

    star: Star
    logs: Mapping[str, DataFrame]


def parse_flat_files(pieces: DataFrame, quarantine: Quarantine) -> FlatFileDataset:
    """Parse all flat files once and quarantine invalid input. A table with no files is empty."""
    jobs = [
        partial(_read_logs, pieces),
        *[partial(_read_table, pieces, table) for table in STAR_TABLES],
    ]
    (entries, *tables), rejected = zip(
        *run_concurrently(pieces.sparkSession, jobs), strict=True
    )
    quarantine.add(union_by_name(rejected))
    star = dict(zip(STAR_TABLES, tables, strict=True))
    return FlatFileDataset(
        star, {feed: decode_entries(entries, feed) for feed in FEEDS}
    )


def _read_logs(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the entries of both logs, and the files that failed to parse."""
    pieces = pieces.filter(col("table_name").isin([f"{feed}_log" for feed in FEEDS]))
    logs = parse_log_files(
        pieces.withColumn("feed", substring_index("table_name", "_", 1))
    )
    return logs.entries, logs.unreadable.withColumn("source_table", lit(_SOURCE))


def _read_table(pieces: DataFrame, table: StarTable) -> tuple[DataFrame, DataFrame]:
    """Parse a table by header name into valid rows and rejected records (misaligned, null key or duplicate key)."""
    pieces = pieces.filter(col("table_name") == table.name).drop("table_name")
    headers = [
        header
        for (header,) in pieces.select(explode(header_names())).distinct().collect()
    ]
    column_names = [header_to_column_name(header, table) for header in headers]
    extra_columns = (
        sorted(set(column_names) - {"", *table.schema.names}) if table in FACTS else []
    )
    schema = struct(table.schema, **dict.fromkeys(extra_columns, DOUBLE))
    column_mapping = map_from_arrays(
        lit(headers).cast("array<string>"), lit(column_names).cast("array<string>")
    )
    lines = lines_by_name(
        pieces, schema, transform(header_names(), lambda header: column_mapping[header])
    )
    records = materialize_as_table(
        lines.withColumn("_key", when(col("is_aligned"), col(table.key)))
    )

    first_occurrence = F.min(F.struct("file_id", "line_no")).alias("_first")
    keys = (
        records.filter(isnotnull("_key"))
        .groupBy("_key")
        .agg(count("*").alias("_uses"), first_occurrence)
    )
    duplicates = keys.filter("_uses > 1").selectExpr(
        "_key", "_first.file_id AS _file_id", "_first.line_no AS _line_no"
    )
    reject_reason = (
        when(~col("is_aligned"), "misaligned_record")
        .when(isnull("_key"), "null_key")
        .when(expr("file_id != _file_id OR line_no != _line_no"), "repeated_key")
    )
    joined = join_lookup(
        records, materialize_as_table(duplicates), ["_key"], by="line_no", how="left"
    )
    rejected = to_quarantine_schema(
        joined.filter(reject_reason.isNotNull()),
        _SOURCE,
        "file_id",
        reject_reason,
        "line",
    )
    return joined.filter(reject_reason.isNull()).select(*schema.names), rejected


def take_over(pieces: DataFrame, data_dir: str) -> None:
    """Migrate the star schema and both raw logs to a data folder that a ``Lake`` can use as its base. Idempotent."""
    spark = pieces.sparkSession
    dataset = parse_flat_files(pieces, Quarantine(spark, f"{data_dir}/quarantine"))
    logs = map_concurrently(
        spark, FEEDS, lambda feed: as_raw_log(dataset.logs[feed], feed)
    )
    tables = {f"stored_{table.name}": df for table, df in dataset.star.items()}
    write_data_folder(
        spark, data_dir, tables | {f"{feed}_log": df for feed, df in logs.items()}
    )


class CsvStar:
    """A star schema whose five tables are CSV snapshots with one header layout each. A missing table reads as empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> Star:
        def read_snapshot(table: StarTable) -> DataFrame:
            snapshot = SnapshotTable(
                self.spark, f"{self.path}/{table.name}", table.schema, CSV
            )
            if (
                table in FACTS
                and (latest_commit := next(snapshot.commits(), None)) is not None
            ):
                raw_df = self.spark.read.options(**CSV.DIALECT).csv(
                    snapshot.commit_path(latest_commit)
                )
                extra_columns = columns_except(raw_df, table.schema.names)
                snapshot.schema = struct(
                    table.schema, **dict.fromkeys(extra_columns, DOUBLE)
                )
            return snapshot.read()

        return map_concurrently(self.spark, STAR_TABLES, read_snapshot)

    def continue_from(self, stored: Star, entries: FeedEntries) -> None:
        """Overwrite the tables with ``stored`` plus the new rows from the entries.

        Each table is replaced atomically, dimensions first, so a failure loses no rows and orphans no foreign keys.
        """

        def refresh_table(table: StarTable) -> DataFrame:
            start_key = (
                stored[table].agg(coalesce(F.max(table.key) + 1, lit(0))).first()[0]
            )
            if table in DIMENSIONS:
                new_rows = build_new_members(table, entries, stored[table], start_key)
            else:
                new_rows = FACT_BUILDERS[table](
                    entries, dimensions, stored[table], start_key
                )
            return write_csv_snapshot(
                union_by_name([stored[table], new_rows]), f"{self.path}/{table.name}"
            )

        dimensions = map_concurrently(self.spark, DIMENSIONS, refresh_table)
        map_concurrently(self.spark, FACTS, refresh_table)


def _list_with_extra_values(star: Star) -> DataFrame:
    def count_extra_values(table: StarTable, df: DataFrame) -> DataFrame:
        non_null_flags = [
            isnotnull(name).cast("int")
            for name in columns_except(df, table.schema.names)
        ]
        return df.withColumn("extra_values", sum(non_null_flags, lit(0)).cast("bigint"))

    return list_star(
        {table: count_extra_values(table, df) for table, df in star.items()},
        "extra_values",
    )


def migrate_flat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the star schema and logs from flat files, preserving all keys, and list all seven tables' rows."""
    migrated = Inputs(spark, run_folder(spark, "migrate_flat_files"))
    take_over(Inputs(spark, data_dir).flat_files(), migrated.data_dir)

    def list_entries(
        feed: str, df: DataFrame, time_column: str, measure: str, *extra_columns: str
    ) -> DataFrame:
        id_columns = [
            lit(f"{feed}_log").alias("table_name"),
            col("entry_id").alias("sk"),
            "city",
        ]
        value_columns = [
            epoch_to_timestamp(time_column).alias("date_time"),
            col(measure).alias("measure"),
        ]
        return df.select(
            *id_columns, *value_columns, *extra_columns, lit(0).alias("extra_values")
        )

    weather, pollution = migrated.logs()
    return union_by_name(
        [
            _list_with_extra_values(migrated.stored_star()),
            list_entries(
                WEATHER, flatten_weather(weather), "dt", "main_temp", "weather_id"
            ),
            list_entries(
                POLLUTION,
                flatten_pollution(pollution),
                READING_TIME,
                "pollution_components_pm2_5",
            ),
        ]
    )


def refresh_csv_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the flat-file star schema from its JSON logs, write it back as CSV, and list its rows."""
    run_dir = run_folder(spark, "refresh_csv_star")
    dataset = parse_flat_files(
        Inputs(spark, data_dir).flat_files(), Quarantine(spark, f"{run_dir}/quarantine")
    )
    target = CsvStar(spark, f"{run_dir}/star")
    target.continue_from(
        dataset.star, wide_entries(*dataset.logs.values(), order=FILE_ORDER)
    )
    return _list_with_extra_values(target.read())
