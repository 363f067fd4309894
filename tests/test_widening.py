"""Tests for schema evolution: adding measures to the star schema and warehouse, and preserving them during maintenance."""

import json

import pytest

from airstar.maintenance.compaction import compact_stored_facts
from airstar.maintenance.key_repair import repair_keys, write_repaired_facts
from airstar.plans.extract import load_recorded_service
from airstar.plans.hourly import Lake
from airstar.plans.publish import restore
from airstar.plans.widening import list_measures, widen_star
from airstar.schemas import DOUBLE, POLLUTION, WEATHER, WEATHER_FACT, struct
from airstar.sources.inputs import Inputs, write_data_folder
from airstar.sources.warehouse import CatalogWarehouse
from airstar.streaming.refresh import IncrementalLake
from tests.compare import assert_same_rows
from tests.rows import (
    START,
    TABLE_SCHEMAS,
    from_epoch,
    make_df,
    make_observation,
    make_reading,
    write_tables,
)

WIDENED_MEASURES = {"temp": 280, "dew_point": 1.5, "note": "dry"}
RESPONSE_BODIES = [
    {WEATHER: make_observation(), POLLUTION: make_reading(pm1="n/a")},
    {
        WEATHER: make_observation(main=WIDENED_MEASURES),
        POLLUTION: make_reading(pm1=3, **{"PM.1": 4}),
    },
]
EXPECTED_AMOUNTS = {
    ("weather_fact", "main_temp"): {5: 280.0, 6: 280.0},
    ("weather_fact", "main_dew_point"): {5: None, 6: 1.5},
    ("pollutants_fact", "pollution_components_pm2_5"): {0: 10.0, 1: 10.0},
    ("pollutants_fact", "pollution_components_pm1"): {0: None, 1: 3.0},
    ("pollutants_fact", "pollution_components_PM.1"): {0: None, 1: 4.0},
}
EXPECTED_CELLS = [
    (table, key, measure, "a", 1, from_epoch(START), value)
    for (table, measure), values_by_key in EXPECTED_AMOUNTS.items()
    for key, value in values_by_key.items()
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write two polls that differ only in new measures. The first poll's observation is already stored as a fact."""
    return write_polls(tmp_path_factory.mktemp("widening"), RESPONSE_BODIES)


def write_polls(folder, polls):
    responses = [
        (from_epoch(n), feed, json.dumps(body))
        for n, bodies in enumerate(polls)
        for feed, body in bodies.items()
    ]
    return write_tables(
        folder,
        city_list=[(0, "a")],
        geocode_responses=[(0, "a", from_epoch(START), 200, '[{"lat": 1, "lon": 2}]')],
        feed_responses=[
            (n, run_time, feed, 1, 2, run_time, 200, body)
            for n, (run_time, feed, body) in enumerate(responses)
        ],
        stored_weather_fact=[
            {
                "weather_fact_sk": 5,
                "weather_sk": 0,
                "location_sk": 0,
                "date_sk": 0,
                "main_temp": 280,
            }
        ],
    )


def test_new_measures_distinguish_facts_and_are_null_in_older_rows(
    spark, data_dir, empty_dir
):
    assert_same_rows(widen_star(spark, data_dir), EXPECTED_CELLS)
    assert widen_star(spark, empty_dir).isEmpty()


def test_warehouse_adds_new_columns_and_retains_them_in_later_runs(
    spark, data_dir, tmp_path
):
    inputs = Inputs(spark, data_dir)
    warehouse = CatalogWarehouse.new_in(spark, str(tmp_path))
    restore(spark, inputs.stored_star(), warehouse)
    for widen in (True, True, False):
        lake = Lake(spark, f"{tmp_path}/lake", inputs, widen=widen)
        assert_same_rows(
            list_measures(
                lake.run(inputs.city_list(), *load_recorded_service(inputs), warehouse)
            ),
            EXPECTED_CELLS,
        )


def test_incremental_runs_add_new_columns_and_preserve_their_values(
    spark, data_dir, tmp_path
):
    warehouse = CatalogWarehouse.new_in(spark, str(tmp_path))
    restore(spark, Inputs(spark, data_dir).stored_star(), warehouse)

    def run_incremental(poll_inputs, widen):
        lake = IncrementalLake(
            spark, f"{tmp_path}/lake", Inputs(spark, data_dir), widen=widen
        )
        return list_measures(
            lake.run(
                poll_inputs.city_list(), *load_recorded_service(poll_inputs), warehouse
            )
        )

    assert_same_rows(
        run_incremental(Inputs(spark, data_dir), widen=True), EXPECTED_CELLS
    )

    # Repeat the second reading with reordered fields, and add a new condition that applies to both earlier readings.
    third_poll = {
        WEATHER: make_observation(condition=2, main={"uv": 7}),
        POLLUTION: make_reading(**{"PM.1": 4.0}, pm1=3),
    }
    measures_df = run_incremental(
        Inputs(spark, write_polls(tmp_path / "later", [*RESPONSE_BODIES, third_poll])),
        widen=False,
    )
    expected_readings = [
        (*row[:1], row[1] + 2, *row[2:4], 2, *row[5:])
        for row in EXPECTED_CELLS
        if row[0] == "pollutants_fact"
    ]
    weather_measures = [
        (5, "main_uv", 1, None),
        (6, "main_uv", 1, None),
        (7, "main_uv", 2, 7.0),
    ]
    weather_measures += [(7, "main_temp", 2, None), (7, "main_dew_point", 2, None)]
    expected_observations = [
        ("weather_fact", key, name, "a", condition, from_epoch(START), value)
        for key, name, condition, value in weather_measures
    ]
    assert_same_rows(
        measures_df, EXPECTED_CELLS + expected_readings + expected_observations
    )


def test_compaction_and_key_repair_preserve_added_measure(spark, tmp_path):
    facts = [
        {"weather_fact_sk": key, "main_dew_point": value}
        for key, value in enumerate([1.0, 2.0, 2.0])
    ]
    widened_df = make_df(
        spark, struct(WEATHER_FACT.schema, main_dew_point=DOUBLE), facts
    )
    tables = {
        name: make_df(spark, schema, []) for name, schema in TABLE_SCHEMAS.items()
    }
    write_data_folder(
        spark, str(tmp_path), tables | {"stored_weather_fact": widened_df}
    )
    assert_same_rows(
        compact_stored_facts(spark, tmp_path).select("sk", "copies"), [(0, 1), (1, 2)]
    )

    inputs = Inputs(spark, tmp_path)
    write_repaired_facts(
        spark,
        repair_keys(inputs.stored_star(), inputs.log(WEATHER)),
        f"{tmp_path}/repaired",
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/repaired/weather_fact").drop("commit"),
        widened_df,
    )


def test_stored_fact_missing_required_column_is_rejected(spark, tmp_path):
    make_df(spark, WEATHER_FACT.schema, []).drop("visibility").write.parquet(
        f"{tmp_path}/stored_weather_fact.parquet"
    )
    with pytest.raises(ValueError, match="visibility:bigint"):
        Inputs(spark, tmp_path).stored(WEATHER_FACT)
