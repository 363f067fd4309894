"""JSON log files keyed by city: ``{city: [{"timestamp": ISO string, "data": payload}, ...], ...}``.

A file is *valid* if it contains exactly one such object. Files are parsed in parallel but are not splittable, so this
format is intended for imports. Append new data to the raw logs, which have one row per entry.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    concat,
    expr,
    forall,
    from_json,
    get,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    posexplode,
    replace,
    sort_array,
    to_json,
    transform,
    transform_values,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from airstar.functions.binding import let
from airstar.functions.json_text import (
    OBJECT,
    STRICT_JSON_OPTIONS,
    VALID,
    WRONG_SHAPE,
    decode_json,
    encode_json,
    validate_json,
)
from airstar.functions.times import epoch_to_timestamp, parse_iso_timestamp
from airstar.operators.joins import (
    broadcast_if_small,
    anti_join_null_safe,
    build_pushdown_filter,
)
from airstar.operators.ordered import assign_surrogate_keys
from airstar.runtime import materialize
from airstar.schemas import (
    BIGINT,
    DATE,
    LOG_FILES,
    LOG_ORDER,
    STRING,
    TIMESTAMP,
    WEATHER,
    struct,
)
from airstar.sources.formats import Reader
from airstar.sources.quarantine import to_quarantine_schema
from airstar.sources.tables import AppendTable

# Entries are ordered by file, by their city's position in the file, and by their position in the city's list.
FILE_ORDER = ("file_id", "city_pos", "seq")
ENTRIES = struct(
    file_id=BIGINT,
    city_pos=BIGINT,
    seq=BIGINT,
    feed=STRING,
    city=STRING,
    ingested_at=TIMESTAMP,
    observed_at=TIMESTAMP,
    payload_json=STRING,
    ingest_date=DATE,
)

_EVENT_TIME_SCHEMA = struct(dt=BIGINT)
_ENTRIES_PER_TASK = 50_000


@dataclass(frozen=True)
class ParsedLogs:
    """Entries from valid files in the ``ENTRIES`` schema, and invalid files in the quarantine schema."""

    entries: DataFrame
    unreadable: DataFrame


def scan_log_files(reader: Reader, path: str, feed: str) -> DataFrame:
    """Read a feed's files, one row per file, for a ``FileRegistry``. Pass ``spark.read`` or ``spark.readStream``."""
    return reader.text(path, wholetext=True).select(
        unix_micros("_metadata.file_modification_time").alias("changed_at"),
        col("_metadata.file_path").alias("path"),
        lit(feed).alias("feed"),
        col("value").alias("file_text"),
    )


class FileRegistry:
    """Assigns a stable ``file_id`` to each file version, identified by full path and modification time.

    New files get IDs above all existing ones, in modification time order. The table also maps IDs back to files.
    """

    _VERSION = ("changed_at", "path")

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(
            spark, path, struct(file_id=BIGINT, changed_at=BIGINT, path=STRING)
        )

    def identify(self, scanned_df: DataFrame) -> DataFrame:
        """Register new file versions and return all scanned files as ``schemas.LOG_FILES``. Idempotent."""
        new_files_df = materialize(
            anti_join_null_safe(
                scanned_df.select(*self._VERSION).distinct(),
                self.table.read(),
                self._VERSION,
            )
        )
        first_id = self.table.next_value("file_id")
        self.table.append(
            assign_surrogate_keys(
                new_files_df, "file_id", self._VERSION, first_id, keep=self._VERSION
            )
        )
        registered_df = self.table.read().filter(
            build_pushdown_filter(scanned_df, "changed_at")
        )
        return scanned_df.join(
            broadcast_if_small(registered_df), list(self._VERSION)
        ).select(*LOG_FILES.names)


def parse_log_files(files_df: DataFrame) -> ParsedLogs:
    """Parse each file once and split the results into entries and invalid files."""
    parsed_df = materialize(
        files_df.withColumn("log", parse_log(col("file_text"))).withColumn(
            "file_text", when(isnull("log"), col("file_text"))
        )
    )
    # A well-formed JSON object that failed to parse as a log does not match the expected schema.
    verdict = replace(
        validate_json(col("file_text"), OBJECT), lit(VALID), lit(WRONG_SHAPE)
    )
    invalid_df = to_quarantine_schema(
        parsed_df.filter(isnull("log")), "log_files", "file_id", verdict, "file_text"
    )
    return ParsedLogs(unnest_log(parsed_df, col("log")), invalid_df)


def parse_log(text: Column) -> Column:
    """Parse a log file into a map of city to ``(timestamp, data)`` entries in file order, or null if it is invalid."""

    def serialize_payloads(entries: Column) -> Column:
        return transform(
            entries, lambda entry: entry.withField("data", to_json(entry["data"]))
        )

    # Parsing a payload as a string preserves its JSON, unless it is itself a JSON string, which loses its quotes.
    # Fall back to slower variant parsing for the rare files that may contain such a payload.
    parsed_via_variant = transform_values(
        _parse(text, "variant"), lambda _, entries: serialize_payloads(entries)
    )
    return when(text.rlike(r'"data"\s*:\s*"'), parsed_via_variant).otherwise(
        _parse(text, "string")
    )


def _parse(text: Column, payload_type: str) -> Column:
    # As in ``is_json``, a sentinel (the text's hash) must directly follow the value, which rejects trailing content.
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit('{"sealed":['), text, lit(',{"'), sentinel, lit('":[]}]}')
    )
    schema = f"sealed array<map<string, array<struct<timestamp: string, data: {payload_type}>>>>, fault string"

    def extract_valid_log(parsed: Column) -> Column:
        log = get(parsed["sealed"], 0)
        trailer = get(parsed["sealed"], 1)
        has_only_objects = forall(
            map_values(log),
            lambda entries: forall(entries, lambda entry: entry.isNotNull()),
        )
        return when(
            parsed["fault"].isNull()
            & array_contains(map_keys(trailer), sentinel)
            & has_only_objects,
            log,
        )

    return let(
        from_json(
            wrapped_json,
            schema,
            STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "fault"},
        ),
        extract_valid_log,
    )


def unnest_log(files_df: DataFrame, log: Column) -> DataFrame:
    """Explode each file's parsed ``log`` into one row per entry, in the ``ENTRIES`` schema."""
    cities_df = files_df.select(
        "file_id", "feed", posexplode(log).alias("city_pos", "city", "entries")
    )
    entries_df = cities_df.select(
        "file_id",
        "feed",
        "city_pos",
        "city",
        posexplode("entries").alias("seq", "entry"),
    )
    payload = col("entry.data")
    observation = when(
        col("feed") == WEATHER, decode_json(payload, _EVENT_TIME_SCHEMA)
    ).otherwise(
        get(decode_json(payload, struct(list=ArrayType(_EVENT_TIME_SCHEMA)))["list"], 0)
    )
    return entries_df.select(
        "file_id",
        col("city_pos").cast("bigint"),
        col("seq").cast("bigint"),
        "feed",
        "city",
        parse_iso_timestamp(col("entry.timestamp")).alias("ingested_at"),
        epoch_to_timestamp(observation["dt"]).alias("observed_at"),
        payload.alias("payload_json"),
    ).withColumn("ingest_date", col("ingested_at").cast("date"))


def to_log_files(log_df: DataFrame, entries_per_file: int) -> DataFrame:
    """Serialize deduplicated entries, in log order, to one ``file_text`` row per file. A city may span files."""
    timestamp = replace(col("ingested_at").cast("string"), lit(" "), lit("T"))
    entry = F.struct(timestamp.alias("timestamp"), col("payload").alias("data")).alias(
        "entry"
    )
    entries_df = log_df.select(F.struct(*LOG_ORDER).alias("place"), "city", entry)
    numbered_df = assign_surrogate_keys(
        entries_df, "position", ["place"], distinct=True
    )
    # Both aggregations share one shuffle. Each task holds its files in memory, so keep partitions small.
    num_partitions = numbered_df.count() // _ENTRIES_PER_TASK + 1
    chunked_df = numbered_df.withColumn(
        "file_no", expr(f"position DIV {entries_per_file}")
    )
    partitioned_df = chunked_df.repartitionByRange(num_partitions, "file_no")
    cities_df = partitioned_df.groupBy("file_no", "city").agg(
        F.min("position").alias("position"),
        sort_array(collect_list(F.struct("position", "entry")))["entry"].alias(
            "entries"
        ),
    )
    sorted_cities = sort_array(
        collect_list(F.struct("position", F.struct("city", "entries").alias("member")))
    )
    files_df = cities_df.groupBy("file_no").agg(
        encode_json(map_from_entries(sorted_cities["member"])).alias("file_text")
    )
    return files_df.select("file_text")
