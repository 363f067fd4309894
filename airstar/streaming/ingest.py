"""Exactly-once streaming ingestion of responses and log files.

Deduplication uses the target tables rather than the state store, which would have to retain a second copy of every
payload indefinitely. Each micro-batch reads only the stored runs or dates that it affects.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, isnotnull, isnull, lit, when

from airstar.functions.json_text import OBJECT, VALID
from airstar.operators.joins import anti_join_null_safe, build_pushdown_filter
from airstar.plans.landing import imported_log
from airstar.runtime import run_concurrently, materialize, run_folder
from airstar.schemas import (
    BIGINT,
    DOUBLE,
    FEED_RESPONSES,
    FEEDS,
    LOG_FILES,
    POLL_KEY,
    STRING,
    TIMESTAMP,
    struct,
)
from airstar.sources.formats import BATCH_BYTES, stream_reader
from airstar.sources.inputs import Inputs
from airstar.sources.keyed_logs import (
    ENTRIES,
    FILE_ORDER,
    FileRegistry,
    parse_log_files,
    scan_log_files,
)
from airstar.sources.quarantine import Quarantine
from airstar.sources.service import body_verdict
from airstar.sources.tables import AppendTable
from airstar.streaming.backfill import backfill_in_order
from airstar.streaming.memory import DeduplicationStore
from airstar.streaming.runner import StreamJob

ENTRY_KEY = ("feed", "city", "ingested_at")

_POLL = struct(run_at=TIMESTAMP, lat=DOUBLE, lon=DOUBLE)
_FEED_RESPONSE = struct(response_id=BIGINT, received_at=TIMESTAMP, body=STRING)
LANDED_POLLS = struct(
    _POLL,
    weather_response_id=BIGINT,
    pollution_response_id=BIGINT,
    weather_body=STRING,
    pollution_body=STRING,
    landed_at=TIMESTAMP,
)


class PollPairing:
    """Ingests a poll once both feeds have a valid response for it, using the first valid response from each.

    Incomplete polls are buffered in a table, with no timeout, until the other feed's response arrives.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.landed = AppendTable(spark, f"{path}/landed", LANDED_POLLS)
        self._waiting = AppendTable(
            spark,
            f"{path}/waiting",
            struct(_POLL, weather=_FEED_RESPONSE, pollution=_FEED_RESPONSE),
        )

    def job(self, responses: DataFrame) -> StreamJob:
        return StreamJob(responses, self.write_batch)

    def write_batch(self, responses: DataFrame, batch_id: int) -> None:
        valid_df = responses.dropna(subset=POLL_KEY).filter(
            body_verdict(OBJECT) == VALID
        )
        incoming_df = valid_df.select(
            *POLL_KEY,
            *[
                when(col("feed") == feed, F.struct(*_FEED_RESPONSE.names)).alias(feed)
                for feed in FEEDS
            ],
            lit(True).alias("is_new"),
        )
        run_filter = build_pushdown_filter(responses, "run_at")
        pending_df = (
            self._waiting.read(before=batch_id)
            .filter(run_filter)
            .withColumn("is_new", lit(False))
        )
        updated_df = (
            pending_df.unionByName(incoming_df)
            .groupBy(*POLL_KEY)
            .agg(
                *[F.min(feed).alias(feed) for feed in FEEDS],
                bool_or("is_new").alias("is_new"),
            )
            .filter("is_new")
        )
        polls = materialize(
            anti_join_null_safe(
                updated_df,
                self.landed.read(before=batch_id).filter(run_filter),
                POLL_KEY,
            )
        )

        is_complete = isnotnull("weather") & isnotnull("pollution")
        complete_df = polls.filter(is_complete).select(
            *POLL_KEY,
            *[
                col(f"{feed}.{field}").alias(f"{feed}_{field}")
                for field in ("response_id", "body")
                for feed in FEEDS
            ],
            greatest("weather.received_at", "pollution.received_at").alias("landed_at"),
        )
        writes = [
            (self.landed, complete_df),
            (self._waiting, polls.filter(~is_complete)),
        ]
        run_concurrently(
            self.spark, [partial(table.append, df, batch_id) for table, df in writes]
        )


class LogFileImport:
    """Ingests each log entry exactly once, even though a rewritten file repeats all its earlier entries.

    Entries are deduplicated by feed, city and timestamp. Entries without a parseable timestamp are routed to
    ``undated``, and malformed files to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = imported_log(spark, f"{path}/log")
        self.undated = AppendTable(spark, f"{path}/undated", ENTRIES)
        self.quarantine = Quarantine(spark, f"{path}/quarantine")
        self.register = FileRegistry(spark, f"{path}/files")

    def job(self, files: DataFrame) -> StreamJob:
        """Build the import job for ``files``, which has one row per file, as ``schemas.LOG_FILES``."""
        return StreamJob(files, self.write_batch)

    def watch(
        self, folder: str, feed: str, batch_bytes: int = BATCH_BYTES
    ) -> StreamJob:
        """Build a job that imports one feed's files as they arrive in ``folder``."""
        file_stream = scan_log_files(
            stream_reader(self.spark, batch_bytes), folder, feed
        )
        return StreamJob(
            file_stream,
            lambda files, batch_id: self.write_batch(
                self.register.identify(files), batch_id
            ),
        )

    def write_batch(self, files: DataFrame, batch_id: int) -> None:
        parsed = parse_log_files(files)
        dedup_store = DeduplicationStore(
            self.log, ENTRY_KEY, narrow_by="ingest_date", order=FILE_ORDER
        )
        writes = [
            (dedup_store.add, parsed.entries.filter(isnotnull("ingested_at"))),
            (self.undated.append, parsed.entries.filter(isnull("ingested_at"))),
            (self.quarantine.add, parsed.unreadable),
        ]
        run_concurrently(
            self.spark, [partial(write, df, batch_id) for write, df in writes]
        )


def stream_land_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed responses, ingest polls with valid responses from both feeds, and return the ingested polls."""
    run_dir = run_folder(spark, "stream_land_polls")
    source_path = Inputs(spark, data_dir).path("feed_responses")
    pairing = PollPairing(spark, run_dir)
    backfill_in_order(
        pairing.job, spark, source_path, FEED_RESPONSES, f"{run_dir}/progress"
    )
    return pairing.landed.read()


def stream_import_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log files and return the deduplicated entries, each with the id of the file it first appeared in."""
    run_dir = run_folder(spark, "stream_import_log_files")
    source_path = Inputs(spark, data_dir).path("log_files")
    importer = LogFileImport(spark, run_dir)
    backfill_in_order(
        importer.job, spark, source_path, LOG_FILES, f"{run_dir}/progress"
    )
    return importer.log.read().select(*ENTRY_KEY, "file_id", "observed_at")
