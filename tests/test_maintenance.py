"""Tests for compaction and surrogate key repair."""

import pytest
from pyspark.sql.functions import col, expr, lit

from airstar.maintenance.compaction import compact_fact, compact_log
from airstar.maintenance.key_repair import repair_keys, repair_shifted_keys
from airstar.maintenance.members import merge_members
from airstar.maintenance.run_repair import repair_renumbered_runs, repair_runs
from airstar.operators.columns import union_by_name
from airstar.plans.entries import FeedEntries
from airstar.plans.facts import append_to_star
from airstar.schemas import FACTS, POLLUTANTS_FACT, WEATHER_FACT
from airstar.sources.inputs import Inputs
from airstar.sources.star_store import StarStore
from airstar.sources.tables import SnapshotTable
from tests.compare import assert_same_rows, normalized_rows
from tests.rows import (
    HOUR,
    START,
    make_entry,
    make_observation,
    pollution_log,
    read_table,
    make_reading,
    weather_log,
)


def test_log_compaction_preserves_payloads_and_distinguishes_null_from_empty(
    spark, tmp_path
):
    payloads = [
        None,
        {},
        {"weather": []},
        {"weather": [None]},
        {"weather": [{}]},
        {"main": {}},
    ]
    payloads += [{"weather": [{"id": 1}, {"id": n}]} for n in (2, 3)]
    log_df = weather_log(
        spark, *[make_entry(n, "a", payload) for n, payload in enumerate(payloads * 2)]
    )
    compacted_df = compact_log(log_df, str(tmp_path))
    assert_same_rows(
        compacted_df,
        log_df.filter(col("entry_id") < len(payloads)).withColumn("copies", lit(2)),
    )
    assert compact_log(compacted_df, str(tmp_path)).count() == len(payloads)


def test_fact_compaction_is_idempotent(spark, odd_dir, tmp_path):
    stored_df = Inputs(spark, odd_dir).stored(WEATHER_FACT)
    target = SnapshotTable(spark, str(tmp_path), WEATHER_FACT.schema)
    compact_fact(stored_df, WEATHER_FACT, target)
    compacted_rows = normalized_rows(target.read())
    assert set(compacted_rows) < set(normalized_rows(stored_df))
    assert {row[1:] for row in compacted_rows} == {
        row[1:] for row in normalized_rows(stored_df)
    }
    compact_fact(target.read(), WEATHER_FACT, target)
    assert normalized_rows(target.read()) == compacted_rows


def test_merge_members_recovers_from_partial_write_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    stored_star = Inputs(spark, odd_dir).stored_star()
    merged_star = merge_members(spark, stored_star, str(tmp_path))
    for state in (
        stored_star | {fact: merged_star[fact] for fact in FACTS},
        merged_star,
    ):
        for table, df in merge_members(spark, state, str(tmp_path)).items():
            assert df.columns == table.schema.names
            assert_same_rows(df, merged_star[table])


def build_sample_star(spark, folder, conditions):
    polls = [
        (4 * hour + n, START + hour * HOUR, f"c{n}")
        for hour in range(6)
        for n in range(4)
    ]
    weather_df = weather_log(
        spark,
        *[
            make_entry(n, city, make_observation(dt, n % conditions, 280.0 + n))
            for n, dt, city in polls
        ],
    )
    pollution_df = pollution_log(
        spark, *[make_entry(n, city, make_reading(dt)) for n, dt, city in polls]
    )
    store = StarStore(spark, str(folder))
    append_to_star(store, FeedEntries.from_logs(weather_df, pollution_df), FACTS)
    return store.read(), weather_df


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Return a star schema with a distinct weather condition per city and a log missing the first hour."""
    star, log_df = build_sample_star(
        spark, tmp_path_factory.mktemp("history"), conditions=4
    )
    return star, log_df.filter("entry_id >= 4")


@pytest.fixture(scope="module")
def shared_history(spark, tmp_path_factory):
    """Return a star schema and log where all cities share three conditions, so most shifted key pairs look valid."""
    return build_sample_star(spark, tmp_path_factory.mktemp("shared"), conditions=3)


def with_keys(star, key, expr_template):
    return {
        **star,
        **{
            fact: star[fact].withColumn(key, expr(expr_template.format(sk=fact.key)))
            for fact in FACTS
        },
    }


def assert_repaired_to(star, log_df, expected_star):
    for fact, df in repair_keys(star, log_df).items():
        assert_same_rows(df.select(*fact.schema.names), expected_star[fact])


@pytest.mark.parametrize("key", ["weather_sk", "location_sk"])
def test_key_repair_remaps_only_facts_loaded_before_renumbering(history, key):
    star, log_df = history
    assert_repaired_to(
        with_keys(star, key, f"{key} + if({{sk}} < 12 AND {key} >= 1, 1, 0)"),
        log_df,
        star,
    )


@pytest.mark.parametrize("hours", [3, 6])
@pytest.mark.parametrize("key", ["weather_sk", "location_sk"])
def test_key_repair_restores_pollutant_facts_when_cities_share_conditions(
    shared_history, key, hours
):
    star, log_df = shared_history
    was_shifted = f"date_sk < {hours} AND {key} >= 1"
    repaired_facts = repair_keys(
        with_keys(star, key, f"{key} + if({was_shifted}, 1, 0)"), log_df
    )
    for fact, df in repaired_facts.items():
        expected_df = star[fact].withColumn("repointed", expr(was_shifted))
        assert_same_rows(
            df.select(*fact.schema.names, col("status") == "repointed"), expected_df
        )
    ambiguous_df = star[POLLUTANTS_FACT].filter(f"date_sk >= {hours} AND {key} >= 2")
    assert_same_rows(
        repaired_facts[POLLUTANTS_FACT]
        .filter("status = 'doubtful'")
        .select(ambiguous_df.columns),
        ambiguous_df,
    )


def test_run_repair_uses_separate_key_mapping_per_run(shared_history):
    star, log_df = shared_history
    run_overrides = [
        {
            "run_at": lit(0),
            "location_sk": expr("location_sk + 1"),
            "weather_sk": expr("(weather_sk + 1) % 3"),
        },
        {
            "run_at": lit(1),
            "weather_sk": expr("if(date_sk = 0 AND location_sk = 0, 77, weather_sk)"),
        },
    ]
    facts = {
        fact: union_by_name(map(star[fact].withColumns, run_overrides))
        for fact in FACTS
    }
    expected_status = expr("if(weather_sk = 77, 'doubtful', 'sound')")
    for fact, df in repair_runs(facts, star, log_df.filter("city != 'c2'")).items():
        assert_same_rows(
            df.filter("run_at = 0 AND status = 'repointed'").select(*fact.schema.names),
            star[fact],
        )
        unchanged_df = (
            facts[fact].filter("run_at = 1").withColumn("status", expected_status)
        )
        assert_same_rows(
            df.filter("run_at = 1").select(unchanged_df.columns), unchanged_df
        )


@pytest.mark.parametrize("data", ["sample_dir", "empty_dir"])
def test_run_repair_preserves_row_count_and_assigns_valid_foreign_keys(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    facts = repair_renumbered_runs(spark, data_dir).toArrow().to_pylist()
    assert len(facts) == sum(
        len(read_table(data_dir, f"shifted_{fact.name}")) for fact in FACTS
    )
    for key, table in (
        ("weather_sk", "stored_weather_dim"),
        ("location_sk", "stored_location_dim"),
    ):
        valid_keys = {None, *[row[key] for row in read_table(data_dir, table)]}
        assert all(
            fact[key] in valid_keys for fact in facts if fact["status"] != "doubtful"
        )


def test_key_repair_applies_common_offset_to_orphaned_keys_without_log_entries(history):
    star, log_df = history
    assert_repaired_to(
        with_keys(star, "weather_sk", "weather_sk + if({sk} < 5, 40, 0)"), log_df, star
    )


def test_key_repair_skips_mismatch_not_caused_by_renumbering(history):
    star, log_df = history
    mismatched_star = with_keys(star, "weather_sk", "if({sk} = 20, 1, weather_sk)")
    assert_repaired_to(mismatched_star, log_df, mismatched_star)


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir", "empty_dir"])
def test_key_repair_preserves_row_count_and_assigns_valid_foreign_keys(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    facts = repair_shifted_keys(spark, data_dir).toArrow().to_pylist()
    assert len(facts) == sum(
        len(read_table(data_dir, f"stored_{fact.name}")) for fact in FACTS
    )
    valid_keys = {
        row["weather_sk"] for row in read_table(data_dir, "stored_weather_dim")
    }
    assert all(
        fact["weather_sk"] in valid_keys
        for fact in facts
        if fact["weather_sk"] != fact["stored_weather_sk"]
    )
