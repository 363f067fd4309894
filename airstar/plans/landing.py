"""Raw JSON ingestion: archive payloads as text, import and recover log files, and quarantine corrupt JSON."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    get,
    length,
    lit,
    pandas_udf,
    when,
)

from airstar.functions.json_text import ARRAY, OBJECT, VALID, encode_json, validate_json
from airstar.operators.columns import union_by_name, with_missing_columns
from airstar.operators.joins import anti_join_null_safe, build_pushdown_filter
from airstar.runtime import run_concurrently, materialize, run_folder, pickle_by_value
from airstar.schemas import DATE, ENVELOPE, FEEDS, LOG_FILES, STRING, WEATHER, struct
from airstar.sources.formats import GZIP_FILES, WHOLE_FILES
from airstar.sources.inputs import Inputs
from airstar.sources.keyed_logs import (
    ENTRIES,
    parse_log,
    parse_log_files,
    to_log_files,
    unnest_log,
)
from airstar.sources.log_repair import close_logs
from airstar.sources.quarantine import (
    QUARANTINE_SCHEMA,
    Quarantine,
    to_quarantine_schema,
)
from airstar.sources.service import HTTP_OK
from airstar.sources.tables import AppendTable, SnapshotTable

ARCHIVED_ENTRIES = struct(
    struct(feed=STRING), ENVELOPE, ingest_date=DATE, payload_json=STRING
)

_MINIMAL_PAYLOAD_SCHEMA = (
    "dt bigint, weather array<struct<id: bigint>>, list array<struct<dt: bigint>>"
)


def archive_log(spark: SparkSession, path: str) -> AppendTable:
    """Return the archive table for both feeds, with payloads as JSON text, partitioned by ingest date."""
    return AppendTable(spark, path, ARCHIVED_ENTRIES, partition_by=["ingest_date"])


def imported_log(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of entries imported from log files, partitioned by ingest date."""
    return AppendTable(spark, path, ENTRIES, partition_by=["ingest_date"])


def archive_entries(entries: DataFrame, feed: str, log: AppendTable) -> None:
    """Append one feed's entries to the archive without deduplicating them."""
    archive_columns = {
        "feed": lit(feed),
        "ingest_date": col("ingested_at").cast("date"),
        "payload_json": encode_json(col("payload")),
    }
    log.append(entries.withColumns(archive_columns))


def import_files(files: DataFrame, log: AppendTable, quarantine: Quarantine) -> None:
    """Append all entries from valid files and quarantine invalid files. Previously imported files are skipped."""
    if not log.is_unwritten():
        files = anti_join_null_safe(
            files,
            log.read().where(build_pushdown_filter(files, "file_id")),
            ["feed", "file_id"],
        )
    parsed = parse_log_files(files)
    run_concurrently(
        log.spark,
        [
            partial(log.append, parsed.entries),
            partial(quarantine.add, parsed.unreadable),
        ],
    )


def export_files(
    log: DataFrame, path: str, entries_per_file: int = 10_000, gzip: bool = False
) -> DataFrame:
    """Export a raw log as JSON files keyed by city, overwriting the snapshot at ``path``, and read the files back."""
    snapshot = SnapshotTable(
        log.sparkSession,
        path,
        struct(file_text=STRING),
        GZIP_FILES if gzip else WHOLE_FILES,
    )
    snapshot.replace(to_log_files(log, entries_per_file))
    return snapshot.read()


def recover_entries(files: DataFrame) -> DataFrame:
    """Recover the complete entries before the first parse error in each corrupt file. Valid files are ignored."""
    corrupt = files.where(parse_log(col("file_text")).isNull())
    repaired = corrupt.withColumn(
        "file_text", pandas_udf(pickle_by_value(close_logs), STRING)("file_text")
    )
    return unnest_log(repaired, parse_log(col("file_text")))


def route_by_verdict(
    records: DataFrame, valid_table: AppendTable, quarantine: Quarantine
) -> None:
    """Append records with a valid ``verdict`` to ``valid_table`` and quarantine the invalid ones."""
    records = materialize(records)
    is_valid = col("verdict") == VALID
    run_concurrently(
        valid_table.spark,
        [
            partial(valid_table.append, records.where(is_valid)),
            partial(quarantine.add, records.where(~is_valid)),
        ],
    )


def append_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both raw logs sequentially, and read the archive back with each payload's timestamp and array size."""
    inputs = Inputs(spark, data_dir)
    log = archive_log(spark, run_folder(spark, "append_raw_log"))
    for feed in FEEDS:
        archive_entries(inputs.log(feed), feed, log)
    is_weather = col("feed") == WEATHER
    element_count = when(is_weather, array_size("outline.weather")).otherwise(
        array_size("outline.list")
    )
    return (
        log.read()
        .withColumn("outline", from_json("payload_json", _MINIMAL_PAYLOAD_SCHEMA))
        .withColumn(
            "dt",
            when(is_weather, col("outline.dt")).otherwise(get("outline.list", 0)["dt"]),
        )
        .withColumn("elements", coalesce(element_count, lit(0)))
        .drop("outline")
    )


def import_keyed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the JSON log files into a log table with one row per entry, and read it back."""
    run_dir = run_folder(spark, "import_keyed_logs")
    log = imported_log(spark, f"{run_dir}/log")
    import_files(
        Inputs(spark, data_dir).log_files(),
        log,
        Quarantine(spark, f"{run_dir}/quarantine"),
    )
    return log.read().drop("ingest_date")


def export_keyed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both raw logs as gzipped JSON files keyed by city, for tools that need that format; list their entries."""
    inputs = Inputs(spark, data_dir)
    run_dir = run_folder(spark, "export_keyed_logs")

    def export_feed(feed: str) -> DataFrame:
        return export_files(
            inputs.log(feed), f"{run_dir}/{feed}", gzip=True
        ).withColumn("feed", lit(feed))

    files = union_by_name(
        run_concurrently(spark, [partial(export_feed, feed) for feed in FEEDS])
    )
    entries = unnest_log(
        with_missing_columns(files, LOG_FILES), parse_log(col("file_text"))
    )
    return entries.select("feed", "city", "ingested_at", "payload_json")


def salvage_corrupt_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entries recovered from corrupt log files to a separate log table, and read it back."""
    log = imported_log(spark, run_folder(spark, "salvage_corrupt_logs"))
    log.append(recover_entries(Inputs(spark, data_dir).log_files()))
    return log.read().drop("observed_at", "ingest_date")


def quarantine_corrupt_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all log files and HTTP 200 bodies, quarantine invalid JSON, and report each one's verdict and length."""
    inputs = Inputs(spark, data_dir)
    run_dir = run_folder(spark, "quarantine_corrupt_json")
    is_http_ok = col("http_status") == HTTP_OK
    sources = [
        (
            inputs.geocode_responses().where(is_http_ok),
            "geocode_responses",
            "response_id",
            "body",
            ARRAY,
        ),
        (
            inputs.feed_responses().where(is_http_ok),
            "feed_responses",
            "response_id",
            "body",
            OBJECT,
        ),
        (inputs.log_files(), "log_files", "file_id", "file_text", OBJECT),
    ]
    records = union_by_name(
        to_quarantine_schema(
            df,
            source_name,
            id_column,
            validate_json(col(text_column), json_type),
            text_column,
        )
        for df, source_name, id_column, text_column, json_type in sources
    )
    valid_table = AppendTable(spark, f"{run_dir}/valid", QUARANTINE_SCHEMA)
    quarantine = Quarantine(spark, f"{run_dir}/quarantine")
    route_by_verdict(records, valid_table, quarantine)
    results = valid_table.read().union(quarantine.read())
    return results.withColumn(
        "characters", coalesce(length("text"), lit(0)).cast("bigint")
    ).drop("text")
