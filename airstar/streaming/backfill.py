"""Backfill a streaming job from historical data, read in place in micro-batches of bounded size.

More data means more batches, not larger ones. Regardless of data volume, the job stops and resumes from its saved
progress during the backfill. A failed backfill can be restarted as long as the source data is unchanged.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.types import StructType

from airstar.schemas import FEEDS, LOG_SCHEMAS
from airstar.sources.filesystem import FileSystem
from airstar.sources.formats import BATCH_BYTES, PARQUET, stream_parquet, stream_reader
from airstar.sources.inputs import Inputs
from airstar.streaming.runner import StreamJob

MIN_BATCHES = 3


def backfill_logs(
    job: Callable[..., StreamJob],
    inputs: Inputs,
    checkpoint: str,
    feeds: Sequence[str] = FEEDS,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Run ``job`` on one stream per raw log, in unordered micro-batches of up to ``batch_bytes``.

    Each stream is a union of file sources over the same files, one per entry id range, and each run enables one more
    source. The range filters are pushed down to the scans, so a log that was written in order is read only once.
    """
    ranges = {feed: _equal_width_ranges(inputs.log(feed), "entry_id") for feed in feeds}

    def read_range(feed: str, index: int, is_enabled: bool) -> DataFrame:
        reader = stream_reader(inputs.spark, batch_bytes).option(
            "pathGlobFilter", "*" if is_enabled else "_no_file"
        )
        return stream_parquet(
            reader, inputs.spark, inputs.log_path(feed), LOG_SCHEMAS[feed]
        ).filter(ranges[feed][index])

    for run in range(MIN_BATCHES):
        streams = [
            reduce(
                DataFrame.union,
                [read_range(feed, i, i <= run) for i in range(MIN_BATCHES)],
            )
            for feed in feeds
        ]
        job(*streams).catch_up(checkpoint)


def backfill_in_order(
    job: Callable[[DataFrame], StreamJob],
    spark: SparkSession,
    path: str,
    schema: StructType,
    checkpoint: str,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Run ``job`` on a Parquet table in order of its first column, one range of about ``batch_bytes`` per batch.

    A file source cannot order files by content, so each range runs as a separate single-batch stream with the range
    index as its batch id. The job must therefore keep its state in tables rather than in the checkpoint.
    """
    fs = FileSystem(spark, checkpoint)
    order_col = col(schema.names[0])
    plan_path = f"{checkpoint}/plan"
    if not fs.exists(plan_path):
        boundaries = quantile_boundaries(
            PARQUET.read(spark.read, path, schema),
            order_col,
            batch_count(spark, path, batch_bytes),
        )
        staging_path = fs.draft(checkpoint)
        fs.write_note(f"{staging_path}/cuts.json", json.dumps(boundaries))
        fs.publish(staging_path, plan_path)

    def run_batch(batch_id: int, in_range: Column) -> None:
        step = job(
            stream_parquet(spark.readStream, spark, path, schema).filter(in_range)
        )
        replace(
            step, write_batch=lambda df, _: step.write_batch(df, batch_id)
        ).catch_up(f"{checkpoint}/{batch_id}")

    for batch_id, in_range in enumerate(
        range_predicates(order_col, json.loads(fs.read_note(f"{plan_path}/cuts.json")))
    ):
        run_batch(batch_id, in_range)


def batch_count(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> int:
    return max(MIN_BATCHES, math.ceil(FileSystem(spark, path).size(path) / batch_bytes))


def quantile_boundaries(
    df: DataFrame, order_col: Column, num_batches: int
) -> list[int]:
    """Return values of an integer column that split ``df`` into up to ``num_batches`` ranges of similar size."""
    percentiles = [i / num_batches for i in range(1, num_batches)]
    return sorted(
        set(
            df.agg(
                percentile_approx(order_col, percentiles, accuracy=20 * num_batches)
            ).first()[0]
            or []
        )
    )


def range_predicates(
    order_col: Column, boundaries: Sequence[Column | int]
) -> list[Column]:
    """Return one predicate per range. The ranges cover all values and have inclusive upper bounds."""
    above_boundary = [
        lit(True),
        *[order_col > boundary for boundary in boundaries],
        lit(False),
    ]
    return [
        above_lower & ~above_upper
        for above_lower, above_upper in pairwise(above_boundary)
    ]


def _equal_width_ranges(df: DataFrame, order_col: str) -> list[Column]:
    low, high = (
        bound or 0 for bound in df.agg(F.min(order_col), F.max(order_col)).first()
    )
    return range_predicates(
        col(order_col),
        [low + (high - low) * i // MIN_BATCHES for i in range(1, MIN_BATCHES)],
    )
