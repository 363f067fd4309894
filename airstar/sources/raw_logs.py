"""The two raw logs that the extract job appends to."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airstar.functions.json_text import decode_json
from airstar.operators.joins import anti_join_null_safe, build_pushdown_filter
from airstar.operators.ordered import assign_surrogate_keys
from airstar.runtime import run_concurrently
from airstar.schemas import (
    FEEDS,
    LOG_SCHEMAS,
    PAYLOAD_SCHEMAS,
    POLLUTION,
    STRING,
    TIMESTAMP,
    WEATHER,
    struct,
)
from airstar.sources.formats import BATCH_BYTES
from airstar.sources.tables import COMMIT, AppendTable

LANDED_LOG_SCHEMAS = {
    feed: struct(LOG_SCHEMAS[feed], run_at=TIMESTAMP, payload_json=STRING)
    for feed in FEEDS
}


class RawLogs:
    """One append-only log per feed. Each entry stores the raw response body and the decoded payload.

    Both logs always contain the same polls: they share commit numbers, and a commit is visible only once it exists
    in both. ``base`` maps each feed to the path of a read-only historical log that this one extends.
    """

    def __init__(
        self, spark: SparkSession, path: str, base: Callable[[str], str] | None = None
    ):
        self.spark = spark
        self.tables = {
            feed: AppendTable(
                spark,
                f"{path}/{feed}_log",
                LANDED_LOG_SCHEMAS[feed],
                base=base(feed) if base else None,
            )
            for feed in FEEDS
        }

    def read(self, feed: str) -> DataFrame:
        return self._history(feed).drop(COMMIT)

    def stream(self, feed: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream a feed's entries. Unlike ``read``, this includes commits missing from the other feed's log."""
        return self.tables[feed].stream(batch_bytes)

    def append(self, polls: DataFrame) -> None:
        """Append polls not yet logged, assigning entry ids above the current maximum in ``run_at`` order.

        A poll has ``city``, ``city_pos``, ``run_at`` and one struct per feed with ``received_at`` and ``body``.
        """
        if self.tables[WEATHER].next_commit() > 0:
            existing_df = self._history(WEATHER).filter(
                (col(COMMIT) >= 0) & build_pushdown_filter(polls, "run_at")
            )
            polls = anti_join_null_safe(polls, existing_df, ["city", "run_at"])
        first_id = max(table.next_value("entry_id") for table in self.tables.values())
        polls = assign_surrogate_keys(
            polls, "entry_id", ["run_at", "city_pos"], first_id, keep=polls.columns
        )
        commit = max(table.next_commit() for table in self.tables.values())
        run_concurrently(
            self.spark,
            [
                partial(self.tables[feed].append, wrap_envelope(polls, feed), commit)
                for feed in FEEDS
            ],
        )

    def _history(self, feed: str) -> DataFrame:
        incomplete_commits = set(self.tables[WEATHER].commits()) ^ set(
            self.tables[POLLUTION].commits()
        )
        return (
            self.tables[feed].history().filter(~col(COMMIT).isin(*incomplete_commits))
        )


def wrap_envelope(polls: DataFrame, feed: str) -> DataFrame:
    """Convert each poll's response for ``feed`` to a log entry with its payload, city and ingestion time."""
    body = col(f"{feed}.body")
    return polls.select(
        "entry_id",
        "city",
        "city_pos",
        col(f"{feed}.received_at").alias("ingested_at"),
        decode_json(body, PAYLOAD_SCHEMAS[feed]).alias("payload"),
        "run_at",
        body.alias("payload_json"),
    )
