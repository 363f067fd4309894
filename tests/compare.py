"""Helpers for order-insensitive comparison of results."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airstar.sql_specs import spec_sql


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def run_spec(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, spec_sql(name))


def normalized_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows in sorted order. JSON payloads are canonicalized so that they compare by value."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        columns = result.to_pydict()
        if "payload_json" in columns:
            columns["payload_json"] = [
                text and canonical_json(text) for text in columns["payload_json"]
            ]
        result = zip(*columns.values(), strict=True)
    return sorted(result, key=_sort_key)


def canonical_json(text: str) -> str:
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
):
    """Assert that the rows are equal in any order, allowing a small floating-point tolerance."""
    actual = normalized_rows(actual)
    expected = normalized_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> list:
    return [
        (
            (0,)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs that ``action`` triggers."""
    return len(_job_ids(spark, action))


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Return the metrics for each stage of the Spark jobs that ``action`` triggers."""
    sc = spark.sparkContext
    stage_ids = {
        stage_id
        for job_id in _job_ids(spark, action)
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def _job_ids(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    tag, sc = uuid.uuid4().hex, spark.sparkContext
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return list(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))
