"""Tests for field and measure discovery against a pure-Python JSON flattening reference."""

import json
from collections import Counter, defaultdict

import pytest

from airstar.plans.schema_drift import (
    MeasureTable,
    unify_record_schema,
    widen_fact_measures,
)
from airstar.schemas import FEED_RESPONSES, WEATHER
from tests.compare import assert_same_rows
from tests.rows import from_epoch, make_df, read_table, write_tables

DATA_DIR_FIXTURES = ["odd_dir", "sample_dir", "empty_dir"]


def flatten_json(value, name):
    if isinstance(value, dict):
        for key, child in value.items():
            yield from flatten_json(child, f"{name}_{key}")
    elif value is not None:
        yield name, value


def read_flattened_responses(data_dir):
    for response in read_table(data_dir, "feed_responses"):
        try:
            body = json.loads(response["body"] or "")
        except ValueError:
            continue
        if response["http_status"] != 200 or not isinstance(body, dict):
            continue
        fields = {}
        for name, value in body.items():
            if (
                isinstance(value, list)
                and name
                == {"weather": "weather", "pollution": "list"}[response["feed"]]
            ):
                name = response["feed"]
                value = value[0] if value and isinstance(value[0], dict) else None
            fields = dict(flatten_json(value, name)) | fields
        yield response, fields


def infer_value_type(values):
    if all(type(value) in (int, float) for value in values):
        return "integer" if all(value % 1 == 0 for value in values) else "decimal"
    types = {type(value) for value in values}
    return (
        {str: "text", bool: "boolean", list: "array"}[types.pop()]
        if len(types) == 1
        else "mixed"
    )


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_field_profile_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    response_counts = Counter()
    occurrences_by_field = defaultdict(list)
    for response, fields in read_flattened_responses(data_dir):
        response_counts[response["feed"]] += 1
        for name, value in fields.items():
            occurrences_by_field[response["feed"], name].append(
                (response["received_at"], value)
            )
    expected = []
    for (feed, name), occurrences in occurrences_by_field.items():
        timestamps, values = zip(*occurrences, strict=True)
        expected.append(
            (
                feed,
                name,
                infer_value_type(values),
                len(values),
                response_counts[feed] - len(values),
                min(timestamps),
            )
        )
    assert_same_rows(unify_record_schema(spark, data_dir), expected)


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_measure_values_match_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    measures_by_feed, rows = defaultdict(set), []
    for response, fields in read_flattened_responses(data_dir):
        prefix = {"weather": "main", "pollution": "pollution"}[response["feed"]]
        numeric_fields = {
            name: float(value)
            for name, value in fields.items()
            if type(value) in (int, float)
        }
        measures_by_feed[response["feed"]] |= {
            name for name in numeric_fields if name.startswith(prefix)
        } - {"pollution_dt"}
        rows.append((response["response_id"], response["feed"], numeric_fields))
    expected = [
        (row_id, name, feed, numeric_fields.get(name))
        for row_id, feed, numeric_fields in rows
        for name in measures_by_feed[feed]
    ]
    assert_same_rows(widen_fact_measures(spark, data_dir), expected)


def make_weather_response(response_id, **measures):
    body = json.dumps({"main": measures})
    return {
        "response_id": response_id,
        "run_at": from_epoch(response_id),
        "feed": WEATHER,
        "http_status": 200,
        "body": body,
    }


def test_schema_evolution_adds_columns_and_column_groups(spark, tmp_path):
    def open_table():
        return MeasureTable(spark, str(tmp_path), WEATHER, group_columns=2)

    for response in (
        make_weather_response(1, temp=280, note="n/a"),
        make_weather_response(2, dew_point=270.5),
        make_weather_response(3, temp=1, A=2),
    ):
        open_table().append(make_df(spark, FEED_RESPONSES, [response]))
    first_group_df, second_group_df = (group.read() for group in open_table().groups)
    assert first_group_df.columns == ["response_id", "main_temp", "main_dew_point"]
    assert_same_rows(
        first_group_df, [(1, 280.0, None), (2, None, 270.5), (3, 1.0, None)]
    )
    assert_same_rows(second_group_df, [(3, 2.0)])
    cells_df = (
        open_table()
        .cells()
        .filter("measure = 'main_A'")
        .select("response_id", "amount")
    )
    assert_same_rows(cells_df, [(1, None), (2, None), (3, 2.0)])


def test_widen_fact_measures_handles_over_ten_thousand_measures(spark, tmp_path):
    measures = {f"m{n}": float(n) for n in range(10_001)}
    data_dir = write_tables(
        tmp_path,
        feed_responses=[
            make_weather_response(1, m7=0.5),
            make_weather_response(2, **measures),
        ],
    )
    expected = [
        (1, f"main_{name}", WEATHER, 0.5 if name == "m7" else None) for name in measures
    ]
    expected += [
        (2, f"main_{name}", WEATHER, amount) for name, amount in measures.items()
    ]
    assert_same_rows(widen_fact_measures(spark, data_dir), expected)
