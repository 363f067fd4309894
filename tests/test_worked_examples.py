"""Tests for jobs on small inputs with hand-calculated results. Malformed files and responses are synthetic test data."""

import math

import pytest

from airstar.jobs import JOBS
from airstar.schemas import POLLUTANTS
from tests.compare import assert_same_rows
from tests.rows import (
    HOUR,
    START,
    from_epoch,
    make_entry,
    make_observation,
    make_reading,
    write_tables,
)

DAY = from_epoch(START).date()
HOURS = [from_epoch(START + n * HOUR) for n in range(25)]
DATE_DIM_ROWS = [
    {"date_sk": n, "date_time": hour, "date": hour.date()}
    for n, hour in enumerate(HOURS)
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def log(**payloads_by_city):
    """Build log entries with sequential IDs, duplicating the first entry to simulate redelivery."""
    polls = [
        (city, payload)
        for city, payloads in payloads_by_city.items()
        for payload in payloads
    ]
    entries = [make_entry(n, city, payload) for n, (city, payload) in enumerate(polls)]
    return entries + entries[:1]


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_stuck_readings_flags_only_long_runs_of_identical_valid_values(run):
    def make_constant_readings(value, *timestamps):
        return [
            make_reading(timestamp, **dict.fromkeys(POLLUTANTS, value))
            for timestamp in timestamps
        ]

    hourly_timestamps = range(0, 4 * HOUR, HOUR)
    readings = log(
        frozen=make_constant_readings(7.0, *hourly_timestamps)
        + make_constant_readings(None, 5000)
        + make_constant_readings(8.0, 5 * HOUR),
        polled_twice=make_constant_readings(7.0, 0, 525),
        across_the_hour=make_constant_readings(7.0, HOUR - 60, HOUR + 60),
        silent=make_constant_readings(None, *hourly_timestamps),
        unmeasured=make_constant_readings(-9999.0, *hourly_timestamps),
    )
    expected_interval = (
        "frozen",
        from_epoch(0),
        from_epoch(3 * HOUR),
        3.0,
        from_epoch(5 * HOUR),
        4,
        7.0,
    )
    assert_same_rows(run("stuck_readings", pollution_log=readings), [expected_interval])


def test_rollup_deduplicates_readings_across_conditions_and_repeated_loads(run):
    readings = [
        (0, 0, 1, 10.0),
        (0, 0, 4, 30.0),
        (0, 24, 2, -9999.0),
        (1, 0, None, 50.0),
    ]
    readings += [(9, 0, 5, 1.0), (0, 99, 5, 1.0)]
    facts = [
        (condition, *values)
        for _ in range(2)
        for values in readings
        for condition in range(3)
    ]
    columns = "pollutants_sk weather_sk location_sk date_sk pollution_main_aqi pollution_components_pm2_5"
    rollup_df = run(
        "pollution_rollup",
        stored_pollutants_fact=make_records(
            columns, *[(key, *fact) for key, fact in enumerate(facts)]
        ),
        stored_location_dim=make_records(
            "location_sk city sys_country", (0, "a", "XA"), (1, "b", None)
        ),
        stored_date_dim=DATE_DIM_ROWS,
    )
    expected = [
        ("day", "XA", "a", DAY, 2, 20.0, 4),
        ("day", "XA", "a", from_epoch(START + 24 * HOUR).date(), 1, None, 2),
        ("day", None, "b", DAY, 1, 50.0, None),
        ("city", "XA", "a", None, 3, 20.0, 4),
        ("city", None, "b", None, 1, 50.0, None),
        ("country", "XA", None, None, 3, 20.0, 4),
        ("country", None, None, None, 1, 50.0, None),
        ("total", None, None, None, 4, 30.0, 4),
    ]
    assert_same_rows(rollup_df.drop("mean_pm10", "mean_no2"), expected)


def test_daily_weather_summary_breaks_ties_by_code_point_and_skips_polar_days(run):
    facts = [
        (0, 0, 270.0, 40, 6, 18),
        (0, 0, 270.0, 40, 6, 18),
        (1, 1, 280.0, None, 6, 16),
        (9, 2, None, 60, 0, 0),
    ]
    facts += [(0, None, 1.0, 1, 1, 2)]
    columns = "weather_fact_sk location_sk weather_sk date_sk main_temp main_humidity sunrise_date_sk sunset_date_sk"
    summary_df = run(
        "daily_weather_summary",
        stored_weather_fact=make_records(
            columns, *[(key, 0, *fact) for key, fact in enumerate(facts)]
        ),
        stored_weather_dim=make_records(
            "weather_sk weather_main", (0, "clear"), (1, "Rain")
        ),
        stored_location_dim=make_records("location_sk city", (0, "a")),
        stored_date_dim=DATE_DIM_ROWS,
    )
    assert_same_rows(
        summary_df, [("a", DAY, 3, 270.0, 275.0, 280.0, 50.0, "Rain", 11.0)]
    )


def test_local_hour_profile_uses_first_utc_offset_and_untruncated_timestamp(run):
    sunday_readings = [
        make_reading(START, pm2_5=1),
        make_reading(START + 60, no2=-9999),
        make_reading(START + 23 * HOUR + 45 * 60),
    ]
    profile_df = run(
        "local_hour_profile",
        weather_log=log(
            a=[
                make_observation(),
                make_observation(timezone=1800),
                make_observation(timezone=0),
            ],
            b=[make_observation()],
        ),
        pollution_log=log(a=sunday_readings, b=[make_reading()]),
    )
    assert_same_rows(
        profile_df,
        [("a", True, 0, 1, 10.0, None, None), ("a", False, 0, 1, 10.0, None, None)],
    )


def test_spike_must_exceed_six_median_absolute_deviations(run):
    def make_hourly_readings(*levels):
        return [make_reading(n * HOUR, pm2_5=level) for n, level in enumerate(levels)]

    # The median is 4.5. The absolute deviations are 0.5 0.5 1.5 1.5 2.5 3.5 12 13, so the MAD is 2.
    readings = log(
        a=make_hourly_readings(1, 2, 3, 4, 5, 6, 16.5, 17.5, -9999, None),
        level=make_hourly_readings(1, 1, 1, 99),
    )
    assert_same_rows(
        run("pollution_spikes", pollution_log=readings),
        [("a", from_epoch(7 * HOUR), 17.5, 4.5, 2.0, 6.5)],
    )


def test_conditions_join_to_readings_on_city_and_hour(run):
    observations = [
        make_observation(0, 9),
        make_observation(60),
        make_observation(HOUR),
        make_observation(2 * HOUR, None),
    ]
    readings = [
        make_reading(5, 4, pm2_5=30),
        make_reading(HOUR, 0, pm2_5=-9999),
        make_reading(2 * HOUR),
        make_reading(3 * HOUR),
    ]
    by_condition_df = run(
        "pollution_by_condition",
        weather_log=log(a=observations, b=[make_observation(0)]),
        pollution_log=log(a=readings, b=[make_reading(0, 1)]),
    )
    assert_same_rows(by_condition_df, [(1, 3, 2, 20.0, None, 0.5)])


def test_feed_join_counts_pairs_of_distinct_observations_and_readings(run):
    pair_counts_df = run(
        "join_feeds_by_city",
        weather_log=log(
            a=[make_observation(0), make_observation(0), make_observation(1), None],
            A=[make_observation(0)],
        ),
        pollution_log=log(
            a=[make_reading(HOUR - 1), make_reading(HOUR), {"list": []}, None]
        ),
    )
    assert_same_rows(pair_counts_df, [("a", 3, 3, 9, 2)])


def test_feeds_are_reconciled_by_ingestion_hour(run):
    def make_ingested_entries(*polls):
        return [
            make_entry(n, city, None) | {"ingested_at": from_epoch(START + seconds)}
            for n, city, seconds in polls
        ]

    reconciled_df = run(
        "reconcile_feeds",
        weather_log=make_ingested_entries(
            (1, "a", 0), (1, "a", 0), (2, "a", 60), (3, "a", HOUR), (4, "b", 0)
        ),
        pollution_log=make_ingested_entries((1, "a", 59), (2, "a", 24 * HOUR)),
    )
    next_day = from_epoch(START + 24 * HOUR).date()
    expected = [
        ("a", DAY, 3, 1, 1, 1, 0, True),
        ("a", next_day, 0, 1, 0, 0, 1, True),
        ("b", DAY, 1, 0, 0, 1, 0, False),
    ]
    assert_same_rows(reconciled_df, expected)


def test_poll_gaps_are_reported_only_between_hours_with_data(run):
    gaps_df = run(
        "poll_gaps",
        weather_log=log(
            a=[
                make_observation(4 * HOUR),
                make_observation(0),
                make_observation(2 * HOUR - 1),
                make_observation(None),
            ]
        ),
        pollution_log=log(
            a=[make_reading(HOUR - 1), make_reading(2 * HOUR)],
            b=[make_reading(9 * HOUR)],
        ),
    )
    expected = [
        ("weather", "a", from_epoch(2 * HOUR), from_epoch(4 * HOUR), 2),
        ("pollution", "a", from_epoch(HOUR), from_epoch(2 * HOUR), 1),
    ]
    assert_same_rows(gaps_df, expected)


def test_out_of_range_values_are_counted_and_excluded_from_min_max(run):
    profile_df = run(
        "measure_quality",
        weather_log=log(
            a=[
                make_observation(main={"humidity": value})
                for value in (100, 101, 0, -1)
            ]
            + [None]
        ),
        pollution_log=log(
            a=[make_reading(aqi=0, pm2_5=-9999), make_reading(aqi=5, pm2_5=None)]
        ),
    )
    assert profile_df.count() == 18
    expected = [
        ("humidity", 5, 1, 2, 0.0, 100.0),
        ("aqi", 2, 0, 1, 5.0, 5.0),
        ("pm2_5", 2, 1, 1, None, None),
    ]
    assert_same_rows(profile_df.filter("impossible > 0").drop("feed", "city"), expected)


def test_audit_distinguishes_null_from_dangling_keys_and_counts_duplicates(run):
    audit_df = run(
        "audit_star_integrity",
        stored_date_dim=DATE_DIM_ROWS,
        stored_weather_dim=make_records("weather_sk weather_id", (0, None), (1, None)),
        stored_location_dim=make_records("location_sk city", (0, "a"), (1, "A")),
        stored_pollutants_fact=make_records(
            "pollutants_sk location_sk weather_sk date_sk",
            (0, 0, None, 0),
            (1, 0, None, 0),
            (2, 5, 1, 0),
        ),
    )
    assert audit_df.count() == 21
    expected = [
        ("weather_dim", "weather_id", "repeated", 1, 2),
        ("pollutants_fact", "weather_sk", "null_key", 2, 3),
        ("pollutants_fact", "location_sk", "dangling_key", 1, 3),
        ("pollutants_fact", "pollutants_sk", "repeated", 1, 3),
    ]
    assert_same_rows(audit_df.filter("bad_rows > 0"), expected)


def test_lookups_use_lowest_surrogate_key_and_drop_only_readings_without_date_match(
    run,
):
    tables = {
        "stored_date_dim": [
            *DATE_DIM_ROWS,
            {"date_sk": 70, "date_time": from_epoch(0)},
        ],
        "stored_weather_dim": make_records(
            "weather_sk weather_id", (4, 1), (3, 1), (5, None)
        ),
        "stored_location_dim": make_records("location_sk city", (8, "a"), (7, "a")),
        "weather_log": log(
            a=[
                make_observation(
                    START + HOUR + 1, sys={"sunrise": 0, "sunset": START - 1}
                )
            ],
            A=[None],
        ),
        "pollution_log": log(
            a=[make_reading(START + 59), make_reading(START - 1), make_reading(None)],
            A=[make_reading()],
        ),
    }
    expected_readings = [
        (0, "a", from_epoch(START + 59), 0, 7),
        (3, "A", from_epoch(START), 0, None),
    ]
    assert_same_rows(run("lookup_reading_keys", **tables), expected_readings)
    expected_observations = [
        (0, 7, 3, 1, 70, None, 1),
        (1, None, 5, None, None, None, 4),
    ]
    assert_same_rows(run("lookup_observation_keys", **tables), expected_observations)


def test_csv_files_with_different_schemas_are_unioned_by_column_name(run):
    csv_texts = [
        "visibility,main_temp,main_temp,other\r\n10000.0,1.5,9,x\r\n2.5,n/a,9,x\r\n1,2"
    ]
    csv_texts += ["main_dew_point\n-3\n\n-3"]
    files = [(n, 0, "weather_fact", text) for n, text in enumerate(csv_texts)] + [
        (2, 0, "date_dim", "visibility\n1")
    ]
    union_df = run("union_stored_csv", staged_files=files).select(
        "file_id", "visibility", "main_temp", "main_dew_point"
    )
    assert_same_rows(
        union_df,
        [
            (0, 10000, 1.5, None),
            (0, None, None, None),
            (1, None, None, -3.0),
            (1, None, None, -3.0),
        ],
    )


def test_staged_surrogate_keys_are_scoped_to_their_batch(run):
    def make_staged_batch(batch_id, cities, facts):
        lines_by_table = {
            "location_dim": [f"{key},{city},,,,," for key, city in cities],
            "date_dim": [
                f"{batch_id},2025-03-09 00:00:00,,,,,,,",
                "9,2025-02-30 00:00:00,,,,,,,",
            ],
            "pollutants_fact": [
                f"0,{location_sk},0,{date_sk},2,,,,,,1.5,,"
                for location_sk, date_sk in facts
            ],
        }
        return [
            (
                10 * batch_id + n,
                batch_id,
                name,
                "\n".join(["header", *lines_by_table[name]]),
            )
            for n, name in enumerate(lines_by_table)
        ]

    files = make_staged_batch(
        1, [(0, '"a, b"'), (0, "later")], [(0, 1), (0.0, 1), (0, 9), (0, 2), ("", 1)]
    )
    files += make_staged_batch(2, [(0, "c"), (5, '"a, b"')], [(5, 2), (0, 2)])
    readings_df = run("consolidate_staged_readings", staged_files=files)
    expected = [("a, b", from_epoch(START), 3, 1), ("c", from_epoch(START), 1, 2)]
    assert_same_rows(
        readings_df.select("city", "date_time", "fact_rows", "first_batch_id"), expected
    )


def test_every_request_has_exactly_one_outcome(run):
    responses = [
        (200, "{}"),
        (200, "[]"),
        (200, None),
        (429, "{}"),
        (503, ""),
        (None, None),
    ]
    outcomes_df = run(
        "request_outcomes",
        feed_responses=[
            (n, from_epoch(0), "weather", 1, 2, from_epoch(HOUR + n), *response)
            for n, response in enumerate(responses)
        ],
        geocode_responses=[(0, "a", from_epoch(HOUR - 1), 200, "[]")],
    )
    assert_same_rows(
        outcomes_df,
        [
            ("weather", from_epoch(HOUR), 6, 1, 2, 1, 1, 1),
            ("geocode", from_epoch(0), 1, 1, 0, 0, 0, 0),
        ],
    )


def test_geocode_drift_is_measured_from_first_location_across_antimeridian(run):
    city_longitudes = [
        ("a", 179.5),
        ("a", -179.5),
        ("a", 179.5),
        ("a", "null"),
        ("steady", 1),
        ("steady", 1),
    ]
    responses = [
        (n, city, from_epoch(0), 200, f'[{{"lat": 0, "lon": {lon}}}]')
        for n, (city, lon) in enumerate(city_longitudes)
    ]
    [drift] = run("geocode_drift", geocode_responses=responses).collect()
    assert drift == (
        "a",
        0.0,
        179.5,
        3,
        2,
        pytest.approx(6371 * math.pi / 180, abs=0.01),
    )
