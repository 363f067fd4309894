"""Tests for initial and incremental star schema loads."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, transform, when

from airstar.plans import facts
from airstar.plans.entries import FeedEntries
from airstar.plans.facts import AppendMode, append_to_star
from airstar.plans.transform import refresh_star
from airstar.schemas import (
    DATE_DIM,
    FACTS,
    LOCATION_DIM,
    POLLUTANTS_FACT,
    WEATHER_DIM,
    WEATHER_FACT,
)
from airstar.sources.formats import CSV, PARQUET
from airstar.sources.star_store import StarStore
from tests.compare import (
    assert_same_rows,
    count_jobs,
    count_shuffled_rows,
    normalized_rows,
)
from tests.rows import (
    HOUR,
    START,
    make_entry,
    make_observation,
    pollution_log,
    make_reading,
    settings,
    weather_log,
)


def load_star_schema(
    spark, store, weather_entries, pollution_entries, mode=AppendMode.NEW_ONLY
):
    append_to_star(
        store,
        FeedEntries.from_logs(
            weather_log(spark, *weather_entries),
            pollution_log(spark, *pollution_entries),
        ),
        FACTS,
        mode,
    )
    return store.read()


def test_initial_load_assigns_surrogate_keys_in_first_seen_order(spark, tmp_path):
    weather_by_city = {
        "cairo": (800, 1755746700, 1755793800),
        "warsaw": (801, 1755746700, 1755798600),
        "beijing": (804, 1755725400, 1755774300),
    }
    weather_entries = [
        make_entry(
            9 - n,
            city,
            make_observation(
                1755768000, condition, sys={"sunrise": sunrise, "sunset": sunset}
            ),
            city_pos=n,
        )
        for n, (city, (condition, sunrise, sunset)) in enumerate(
            weather_by_city.items()
        )
    ]
    pollution_entries = [
        make_entry(n, city, make_reading(1755768600), city_pos=n)
        for n, city in enumerate(weather_by_city)
    ]
    star = load_star_schema(
        spark, StarStore(spark, str(tmp_path)), weather_entries, pollution_entries
    )

    expected_hours = [(21, 9), (21, 3), (20, 21), (21, 16), (21, 17), (21, 11)]
    assert [row[:2] for row in normalized_rows(star[DATE_DIM])] == [
        (n, datetime(2025, 8, *day_hour)) for n, day_hour in enumerate(expected_hours)
    ]
    assert [row[:2] for row in normalized_rows(star[LOCATION_DIM])] == list(
        enumerate(weather_by_city)
    )
    assert [row[:2] for row in normalized_rows(star[WEATHER_DIM])] == [
        (0, 800),
        (1, 801),
        (2, 804),
    ]
    assert [row[3:6] for row in normalized_rows(star[WEATHER_FACT])] == [
        (0, 1, 3),
        (0, 1, 4),
        (0, 2, 5),
    ]
    assert [row[:4] for row in normalized_rows(star[POLLUTANTS_FACT])] == [
        (n, n, n, 0) for n in range(3)
    ]
    assert all(df.columns == table.schema.names for table, df in star.items())


@pytest.mark.parametrize("file_format", [PARQUET, CSV], ids=["parquet", "csv"])
def test_incremental_load_appends_without_modifying_existing_rows(
    spark, tmp_path, file_format
):
    store = StarStore(spark, str(tmp_path), file_format=file_format)
    weather_entries = [
        make_entry(1, "a", make_observation(timezone=0)),
        make_entry(2, "late", make_observation()),
    ]
    pollution_entries = [
        make_entry(n, "a", make_reading(dt))
        for n, dt in enumerate([START + 300, START + 3300, None])
    ]
    initial_rows = {
        table: normalized_rows(df)
        for table, df in load_star_schema(
            spark, store, weather_entries, pollution_entries
        ).items()
    }
    assert [len(rows) for rows in initial_rows.values()] == [1, 1, 1, 1, 1]

    weather_entries += [
        make_entry(
            0, "a", make_observation(START - HOUR, condition=None, timezone=3600)
        )
    ]
    updated_star = load_star_schema(
        spark, store, weather_entries, [*pollution_entries, make_entry(4, "late", None)]
    )
    assert all(
        normalized_rows(updated_star[table])[:1] == rows
        for table, rows in initial_rows.items()
    )
    assert_same_rows(
        updated_star[LOCATION_DIM].select("location_sk", "city", "timezone"),
        [(0, "a", 0), (1, "late", None)],
    )
    assert [row[:4] for row in normalized_rows(updated_star[POLLUTANTS_FACT])] == [
        (0, 0, 0, 0),
        (1, 0, 1, 0),
    ]
    assert updated_star[WEATHER_FACT].count() == 3


def test_noop_loads_have_constant_job_count_and_leave_no_new_files(spark, tmp_path):
    def run_load():
        load_star_schema(
            spark,
            StarStore(spark, str(tmp_path)),
            [make_entry(1, "a", make_observation())],
            [make_entry(1, "a", make_reading())],
        )

    run_load()
    initial_paths = sorted(tmp_path.rglob("*"))
    # Disable AQE for a stable job count: it starts a job per shuffle and cancels unneeded ones at varying times.
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert len({count_jobs(spark, run_load) for _ in range(3)}) == 1
    assert sorted(tmp_path.rglob("*")) == initial_paths


def test_reappend_mode_duplicates_facts_but_not_dimensions(spark, tmp_path):
    store = StarStore(spark, str(tmp_path))
    for _ in range(2):
        star = load_star_schema(
            spark,
            store,
            [make_entry(1, "a", make_observation())],
            [make_entry(1, "a", make_reading())],
            AppendMode.REAPPEND,
        )
    assert [df.count() for df in star.values()] == [1, 1, 1, 2, 2]


def test_new_measure_adds_column_with_nulls_for_existing_facts(spark, tmp_path):
    weather_df = weather_log(
        spark,
        make_entry(1, "a", make_observation()),
        make_entry(2, "a", make_observation()),
    )
    pollution_df = pollution_log(
        spark, make_entry(1, "a", make_reading()), make_entry(2, "a", make_reading())
    )
    new_measure = when(col("entry_id") == 2, 1.5)
    evolved_readings = transform(
        "payload.list", lambda reading: reading.withField("components.pm1", new_measure)
    )
    evolved_logs = (
        weather_df.withColumn(
            "payload", col("payload").withField("main.dew_point", new_measure)
        ),
        pollution_df.withColumn(
            "payload", col("payload").withField("list", evolved_readings)
        ),
    )
    for logs in ((weather_df, pollution_df), evolved_logs, (weather_df, pollution_df)):
        append_to_star(
            StarStore(spark, str(tmp_path)), FeedEntries.from_logs(*logs), FACTS
        )
    star = StarStore(spark, str(tmp_path)).read()
    assert_same_rows(
        star[WEATHER_FACT].select("weather_fact_sk", "main_dew_point"),
        [(0, None), (1, 1.5)],
    )
    assert_same_rows(
        star[POLLUTANTS_FACT].select("pollutants_sk", "pollution_components_pm1"),
        [(0, None), (1, 1.5)],
    )


def test_only_skewed_city_hours_are_exploded_before_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(facts, "MAX_GROUP_ROWS", 100)
    hours = [0] * 101 + [1 + n % 30 for n in range(3000)]
    weather_entries = [
        make_entry(n, "a", make_observation(condition=n)) for n in range(5)
    ]
    pollution_entries = [
        make_entry(n, "a", make_reading(START + hour * HOUR, pm2_5=float(n)))
        for n, hour in enumerate(hours)
    ]
    store = StarStore(spark, str(tmp_path))
    assert count_shuffled_rows(
        spark,
        lambda: load_star_schema(spark, store, weather_entries, pollution_entries),
    ) < 2.5 * len(pollution_entries)
    sorted_facts = sorted(
        (hour, condition, n) for n, hour in enumerate(hours) for condition in range(5)
    )
    actual_df = (
        store[POLLUTANTS_FACT]
        .read()
        .select("pollutants_sk", "date_sk", "weather_sk", "pollution_components_pm2_5")
    )
    assert_same_rows(actual_df, [(key, *fact) for key, fact in enumerate(sorted_facts)])


def measure_incremental_shuffle_per_entry(spark, tmp_path, fact):
    """Return shuffled rows per entry when appending a 20-hour log that overlaps one hour of stored facts."""

    def build_entries(entry_ids):
        weather_entries = [
            make_entry(n, "a", make_observation(START + n % 20 * HOUR, temp=float(n)))
            for n in entry_ids
        ]
        pollution_entries = [
            make_entry(n, "a", make_reading(START + n % 20 * HOUR, pm2_5=float(n)))
            for n in entry_ids
        ]
        return FeedEntries.from_logs(
            weather_log(spark, *weather_entries),
            pollution_log(spark, *pollution_entries),
        )

    store = StarStore(spark, str(tmp_path))
    incremental_batch = build_entries(range(4000))
    append_to_star(store, build_entries(range(0, 2000, 20)), [fact])
    original_read = store[fact].read
    store[fact].read = lambda: original_read().hint("merge")
    shuffled_row_count = count_shuffled_rows(
        spark, lambda: append_to_star(store, incremental_batch, [fact])
    )
    assert normalized_rows(original_read().select(fact.key)) == [
        (n,) for n in range(4000)
    ]
    return shuffled_row_count / 4000


def test_incremental_pollutant_load_skips_join_shuffle_for_new_hours(spark, tmp_path):
    assert measure_incremental_shuffle_per_entry(spark, tmp_path, POLLUTANTS_FACT) < 2.5


def test_incremental_weather_load_skips_join_shuffle_for_new_hours(spark, tmp_path):
    assert measure_incremental_shuffle_per_entry(spark, tmp_path, WEATHER_FACT) < 2.5
