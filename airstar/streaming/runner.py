"""Helpers for starting Structured Streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its ``foreachBatch`` writer, which receives each micro-batch and its id."""

    stream: DataFrame
    write_batch: Callable[[DataFrame, int], object]
    output_mode: str = "append"

    def start(self, checkpoint_dir: str, every: str | None = None) -> StreamingQuery:
        """Start the query, triggering ``every`` interval (e.g. ``"1 hour"``) or, by default, with ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.write_batch
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )

    def catch_up(self, checkpoint_dir: str) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start(checkpoint_dir).awaitTermination()


def run_periodically(
    spark: SparkSession,
    action: Callable[[], object],
    checkpoint_dir: str,
    every: str = "1 hour",
) -> StreamingQuery:
    """Run ``action`` now and at the start of every interval. Missed runs are skipped; a failure stops the query."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return StreamJob(ticks, lambda batch_df, batch_id: action()).start(
        checkpoint_dir, every
    )
