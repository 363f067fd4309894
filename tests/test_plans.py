"""Tests for physical plan properties that determine job performance on large clusters."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count, spark_partition_id

from airstar.jobs import JOBS
from airstar.operators import joins
from airstar.operators.joins import build_pushdown_filter
from airstar.plans.landing import archive_entries, archive_log
from airstar.plans.lookups import with_natural_keys
from airstar.runtime import materialize, run_folder, shared_folder
from airstar.schemas import LOCATION_DIM, WEATHER
from airstar.sources.inputs import Inputs
from tests.compare import assert_same_rows, final_plan
from tests.rows import make_df, settings

EXPECTED_SHUFFLE_COUNTS = {
    "normalize_weather": 0,
    "normalize_pollution": 0,
    "monthly_aqi_hours": 2,
    "rolling_pollutant_means": 2,
    "pollution_episodes": 2,
    "pollution_spikes": 2,
    "fill_short_gaps": 2,
    "pollution_trend": 2,
    "poll_gaps": 2,
    "most_polluted_cities": 3,
    "fit_weather_effects": 3,
    "weather_pollutant_correlation": 3,
    "join_feeds_by_city": 4,
}


@pytest.fixture
def plan_of(spark, odd_dir):
    """Yield a function that returns a job's physical plan with automatic broadcast joins disabled."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        yield lambda job_name: final_plan(JOBS[job_name](spark, odd_dir))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_reports_run_in_jvm_with_expected_shuffle_count(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert plan.count("Exchange hashpartitioning") == EXPECTED_SHUFFLE_COUNTS[name]


def test_scan_prunes_unused_payload_fields(plan_of):
    assert (
        "payload:struct<list:array<struct<dt:bigint,main:struct<aqi:bigint>>>>>"
        in plan_of("monthly_aqi_hours")
    )
    assert "payload:struct<list:array<struct<dt:bigint>>>>" in plan_of(
        "lookup_reading_keys"
    )


def test_ranking_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of("most_polluted_cities")
    )


def test_dimension_lookup_distributes_skewed_key_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "measure_bytes", lambda df: 2**62)
    star = {
        LOCATION_DIM: make_df(
            spark, "location_sk bigint, city string", [(0, "hot"), (1, "quiet")]
        )
    }
    facts_df = make_df(
        spark,
        "sk bigint, location_sk bigint",
        list(enumerate([0] * 997 + [1, 2, None])),
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        joined_df = with_natural_keys(facts_df, star, [LOCATION_DIM])
        assert (
            max(
                size
                for _, size in joined_df.groupBy(spark_partition_id())
                .agg(count("city"))
                .collect()
            )
            < 500
        )
        assert_same_rows(
            joined_df.select("sk", "city"),
            enumerate(["hot"] * 997 + ["quiet", None, None]),
        )


def test_pushdown_filter_prunes_date_partitions(spark, odd_dir, tmp_path):
    log_table = archive_log(spark, str(tmp_path))
    archive_entries(Inputs(spark, odd_dir).log(WEATHER), WEATHER, log_table)
    date_filter = build_pushdown_filter(
        log_table.read().filter("ingest_date = '2025-03-10'"), "ingest_date"
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*= 2025-03-10",
        final_plan(log_table.read().filter(date_filter)),
    )


def test_intermediate_results_and_outputs_use_checkpoint_dir(spark):
    assert run_folder(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
