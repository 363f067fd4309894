"""Tests for column expressions. The malformed JSON and CSV inputs are synthetic."""

import json
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from airstar.functions import times
from airstar.functions.csv_text import parse_field, split_fields
from airstar.functions.json_fields import json_shape
from airstar.functions.json_text import ARRAY, OBJECT, decode_json, validate_json
from airstar.functions.urls import build_feed_urls, build_geocode_url
from airstar.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    struct,
)
from tests.rows import HOUR, START, from_epoch, make_df, settings

X = "x"


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, f"{X} {data_type}", [(value,) for value in values]).select(
        expression
    )
    return df.toArrow().column(0).to_pylist()


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, data_type), strict=True))
        == cases
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_functions_ignore_session_time_zone(spark, zone):
    seconds = [0, START + 2 * HOUR + 1800, 4102444799]
    timestamp = times.epoch_to_timestamp(X)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, timestamp, seconds, "bigint") == [
            from_epoch(value) for value in seconds
        ]
        assert (
            evaluate(spark, times.timestamp_to_epoch(timestamp), seconds, "bigint")
            == seconds
        )
        assert evaluate(spark, times.epoch_to_date(X), seconds, "bigint") == [
            from_epoch(value).date() for value in seconds
        ]
        assert evaluate(spark, times.floor_to_hour(X), seconds, "bigint") == [
            0,
            START + 2 * HOUR,
            4102441200,
        ]
        [parts] = evaluate(
            spark,
            F.struct(*times.calendar_parts(timestamp).values()),
            seconds[1:2],
            "bigint",
        )
    assert list(parts.values()) == [date(2025, 3, 9), 2025, 3, 9, "Sunday", 2, True]


def test_parse_iso_timestamp(spark):
    valid_cases = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:00.25": datetime(2025, 3, 9, 2, 30, 0, 250000),
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T04:30:00+02:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "2025",
            "now",
            "2025-02-30T00:00:00",
            "2025-03-09T25:00:00",
            "1741478400",
        ]
    )
    assert_expression_results(
        spark, times.parse_iso_timestamp(col(X)), valid_cases | invalid_cases
    )


def test_validate_json_classifies_input(spark):
    malformed = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1}}',
        "{}]",
        "{},{}",
        "{},1]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
    ]
    malformed += [
        '{"a":1,}',
        '{"a":"\t"}',
        '{"a":tru}',
        "\ufeff{}",
        "{}\f",
        "/**/{}",
        '"',
        '{"a":"\\x"}',
        "1 2",
    ]
    cases = {
        **dict.fromkeys([None, "", " \t\r\n"], "empty"),
        **dict.fromkeys(malformed, "malformed"),
        **dict.fromkeys(["[]", "null", "-1.5e3", '"{}"'], "wrong_shape"),
        **dict.fromkeys(
            ["{}", '{"\\ud800": "\\udc00"}', '\n {"a": ["]}", {"b": null}]}\r\n'],
            "valid",
        ),
    }
    assert_expression_results(spark, validate_json(col(X), OBJECT), cases)
    assert_expression_results(
        spark,
        validate_json(col(X), ARRAY),
        {"[]": "valid", "{}": "wrong_shape", "[]]": "malformed"},
    )


def test_decode_json_nulls_only_fields_with_type_mismatches(spark):
    schema = struct(
        a=DOUBLE,
        n=BIGINT,
        inner=struct(m=BIGINT),
        items=ArrayType(struct(k=BIGINT)),
        last=STRING,
    )
    cases = {
        '{"a": 5, "n": 7.0, "inner": {"m": 1e3}, "items": [{"k": 1}, 5], "last": "z"}': (
            5.0,
            7,
            1000,
            [1, None],
        ),
        '{"a": "1.5", "n": "3", "inner": {"m": 2.5}, "items": [[{"k": 1}]], "last": "z"}': (
            None,
            None,
            None,
            [None],
        ),
        '{"a": "NaN", "n": true, "inner": {"m": {"m": 1}}, "items": [], "last": "z"}': (
            None,
            None,
            None,
            [],
        ),
        '{"a": [1], "n": 1e30, "inner": {}, "items": [{"k": "n/a"}], "last": "z"}': (
            None,
            None,
            None,
            [None],
        ),
    }
    decoded = evaluate(spark, decode_json(col(X), schema), cases)
    actual = [
        (row["a"], row["n"], row["inner"]["m"], [item["k"] for item in row["items"]])
        for row in decoded
    ]
    assert actual == list(cases.values())
    assert {row["last"] for row in decoded} == {"z"}


_TEXT = st.text('a1e.-:," \\{}', max_size=5)
_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | _TEXT
)
_VALUES = st.recursive(
    _SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(_TEXT, inner),
    max_leaves=8,
)


@hypothesis_settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(_VALUES, min_size=10, max_size=20),
    indent=st.sampled_from([None, 2]),
)
def test_json_shape_preserves_field_names_and_types(spark, values, indent):
    def infer_types(value):
        if isinstance(value, dict):
            return {name: infer_types(child) for name, child in value.items()}
        if isinstance(value, list):
            return [infer_types(child) for child in value]
        return ("whole", value % 1 == 0) if type(value) in (int, float) else type(value)

    shapes = evaluate(
        spark,
        json_shape(col(X)),
        [json.dumps(value, indent=indent) for value in values],
    )
    assert [infer_types(json.loads(shape)) for shape in shapes] == [
        infer_types(value) for value in values
    ]


def test_json_shape_is_equal_for_documents_differing_only_in_values(spark):
    documents = [
        '{"pm2_5":1.25,"1h":-3,"name":"a"}',
        '{"pm2_5":-70.01,"1h":12.0,"name":"b\\":7"}',
    ]
    assert set(evaluate(spark, json_shape(col(X)), documents)) == {
        '{"pm2_5":5.5,"1h":55,"name":""}'
    }


def test_split_fields_handles_csv_quoting(spark):
    valid_cases = {
        "a,,b ,": ["a", "", "b ", ""],
        '"a,""b""",c\\,""': ['a,"b"', "c\\", ""],
        '""""': ['"'],
    }
    long_field = {'"' + 'x,""' * 50_000 + '"': ['x,"' * 50_000]}
    assert_expression_results(
        spark,
        split_fields(col(X)),
        valid_cases | long_field | dict.fromkeys(['"a', 'a"b', '"a"b', ' "a"', '"a""']),
    )


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (
            BIGINT,
            {
                "10000.0": 10000,
                "-3": -3,
                "1.0E7": 10**7,
                "9223372036854775807.0": 2**63 - 1,
            },
            [
                "2.5",
                "1e-1",
                "1.00000000000000000001",
                "9223372036854775808",
                "1e400",
                " 1",
                "0x1",
                "1L",
                "١",
            ],
        ),
        (INT, {"2147483647": 2**31 - 1}, ["2147483648", "3e9"]),
        (
            DOUBLE,
            {"5": 5.0, "-.5": -0.5, "1e-05": 1e-5},
            ["NaN", "inf", "1e999", "1d", "0x1p3", "1 ", "n/a", "."],
        ),
        (BOOLEAN, {"True": True, "fALSE": False}, ["1", "yes", "t"]),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-1", "2025-01-01 00:00:00"],
        ),
        (
            TIMESTAMP,
            {"2025-03-09 02:00:00": from_epoch(START + 2 * HOUR)},
            ["2025-03-09T02:00:00", "2025-03-09 24:00:00"],
        ),
        (STRING, {" a ": " a "}, []),
    ],
    ids=lambda value: value.typeName() if hasattr(value, "typeName") else "",
)
def test_parse_field_casts_valid_values_and_nulls_invalid_values(
    spark, data_type, fitting, unfit
):
    assert_expression_results(
        spark,
        parse_field(col(X), data_type),
        fitting | dict.fromkeys([*unfit, "", None]),
    )


def test_request_urls(spark):
    assert_expression_results(
        spark,
        build_geocode_url("h://x", col(X)),
        {" é&~*-_.+": "h://x/geo/1.0/direct?q=+%C3%A9%26%7E*-_.%2B"},
    )
    url = build_feed_urls("h://x", col(X), lit(-180.0))["weather"]
    formatted_lats = {1e-7: "0.0000001", -1e-9: "0.0000000", 12.345678951: "12.3456790"}
    cases = {
        lat: f"h://x/data/2.5/weather?lat={text}&lon=-180.0000000"
        for lat, text in formatted_lats.items()
    }
    assert_expression_results(spark, url, cases, "double")
