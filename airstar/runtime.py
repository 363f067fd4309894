"""Spark session setup, shared storage paths, and helpers for running Spark jobs."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from airstar.sources.filesystem import FileSystem

K = TypeVar("K")
T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "airstar", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on them, so any session works."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airstar-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path in the shared directory for one run of ``job_name``."""
    return f"{shared_folder(spark).rstrip('/')}/airstar/{job_name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it when the ``with`` block exits."""
    parent = f"{shared_folder(spark).rstrip('/')}/airstar"
    fs = FileSystem(spark, parent)
    path = fs.draft(parent)
    try:
        yield path
    finally:
        fs.discard(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result is reused and survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Like ``materialize``, but write Parquet to get accurate size statistics. Use this for iterative self-joins.

    A checkpoint retains its estimated size. Joins multiply these estimates, and within twenty iterations they grow
    so large that query planning hangs. The table is written under ``folder``, if given.
    """
    path = (
        f"{folder}/{uuid.uuid4().hex}"
        if folder
        else run_folder(rows.sparkSession, "intermediate")
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently. Waits for all to finish, then returns their results or raises."""
    jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(job) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, keys: Iterable[K], job: Callable[[K], T]
) -> dict[K, T]:
    """Run ``job`` concurrently for each key and return the results by key."""
    keys = list(keys)
    return dict(
        zip(
            keys,
            run_concurrently(spark, [partial(job, key) for key in keys]),
            strict=True,
        )
    )


def pickle_by_value(func: Callable[..., T]) -> Callable[..., T]:
    """Register the module of ``func`` for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return func
