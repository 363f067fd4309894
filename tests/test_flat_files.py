"""Tests for migrating and refreshing a star schema stored in flat files. The corrupt inputs are synthetic."""

import csv
import json
from collections import Counter

import pytest

from airstar.plans import flat_files
from airstar.plans.flat_files import (
    CsvStar,
    migrate_flat_files,
    parse_flat_files,
    refresh_csv_star,
    take_over,
)
from airstar.plans.hourly import Lake
from airstar.plans.transform import list_star
from airstar.plans.widening import wide_entries
from airstar.runtime import map_concurrently
from airstar.schemas import POLLUTANTS_FACT, WEATHER_FACT
from airstar.sources.inputs import Inputs
from airstar.sources.keyed_logs import FILE_ORDER
from airstar.sources.quarantine import Quarantine
from tests.compare import assert_same_rows, read_folder_contents
from tests.rows import (
    HOUR,
    START,
    from_epoch,
    make_observation,
    read_table,
    make_reading,
    write_tables,
)

CITY = ' a, "b"'
WEATHER_KEYS = "weather_fact_sk,weather_sk,location_sk,date_sk"
POLLUTANT_KEYS = "pollutants_sk,location_sk,weather_sk,date_sk"


def log(*payloads, city=CITY):
    return json.dumps({city: [{"data": payload} for payload in payloads]}, indent=4)


INPUT_FILES = [
    (
        "date_dim",
        "date_sk,date_time\r\n6,2025-03-09 00:00:00\r\n4.0,2025-03-09 00:00:00",
    ),
    ("weather_dim", "weather_id,note,weather_sk\n1,ignored,2\n"),
    ("location_dim", 'location_sk,city\n7," a, ""b"""\n7,second use\n,no key\n8\n'),
    ("location_dim", "location_sk,city\n7,third use\n"),
    ("weather_fact", f"{WEATHER_KEYS},main_dew_point,main_temp\n3,2,7,4,1.5,280\n"),
    ("weather_fact", f"{WEATHER_KEYS},main_temp\n5,99,7,4,n/a\n"),
    ("pollutants_fact", f"{POLLUTANT_KEYS},main_aqi,components_pm2_5\n9,7,2,4,2,10\n"),
    ("pollutants_fact", POLLUTANT_KEYS),
    (
        "weather_log",
        log(make_observation(main={"temp": 280, "dew_point": 1.5}), make_observation()),
    ),
    ("weather_log", log({"dt": "soon", "main": {"temp": "280"}}, city="only here")),
    (
        "pollution_log",
        log(
            make_reading(),
            make_reading(pm1=3),
            make_reading(START + HOUR),
            make_reading(),
        ),
    ),
    ("pollution_log", '{"cut off": ['),
]
NOW = from_epoch(START)
LATER = from_epoch(START + HOUR)
STORED_ROWS = [
    ("date_dim", 4, None, None, NOW, None, 0),
    ("date_dim", 6, None, None, NOW, None, 0),
    ("weather_dim", 2, None, 1, None, None, 0),
    ("location_dim", 7, CITY, None, None, None, 0),
    ("weather_fact", 3, CITY, 1, NOW, 280.0, 1),
    ("weather_fact", 5, CITY, None, NOW, None, 0),
    ("pollutants_fact", 9, CITY, 1, NOW, 10.0, 0),
]
ADDED_ROWS = [
    ("date_dim", 7, None, None, LATER, None, 0),
    ("weather_fact", 6, CITY, 1, NOW, 280.0, 0),
    ("pollutants_fact", 10, CITY, 1, NOW, 10.0, 1),
    ("pollutants_fact", 11, CITY, 1, LATER, 10.0, 0),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("flat"),
        flat_files=[(n, *file) for n, file in enumerate(INPUT_FILES)],
    )


def test_migration_preserves_surrogate_keys_and_log_entries(spark, data_dir):
    entries = [("weather_log", n, CITY, 1, NOW, 280.0, 0) for n in (0, 1)]
    entries += [("weather_log", 2, "only here", None, None, None, 0)]
    entries += [
        ("pollution_log", n, CITY, None, timestamp, 10.0, 0)
        for n, timestamp in enumerate([NOW, NOW, LATER, NOW])
    ]
    assert_same_rows(migrate_flat_files(spark, data_dir), STORED_ROWS + entries)


def test_migration_quarantines_invalid_records_once_and_supports_later_runs(
    spark, data_dir, tmp_path
):
    take_over(Inputs(spark, data_dir).flat_files(), f"{tmp_path}/data")
    files_before = read_folder_contents(tmp_path)
    take_over(Inputs(spark, data_dir).flat_files(), f"{tmp_path}/data")
    assert read_folder_contents(tmp_path) == files_before
    rejected = [
        (2, "repeated_key", "7,second use"),
        (2, "null_key", ",no key"),
        (2, "misaligned_record", "8"),
    ]
    rejected += [
        (3, "repeated_key", "7,third use"),
        (11, "malformed", INPUT_FILES[11][1]),
    ]
    assert_same_rows(
        Quarantine(spark, f"{tmp_path}/data/quarantine").read().drop("source_table"),
        rejected,
    )

    lake = Lake(
        spark, f"{tmp_path}/lake", Inputs(spark, f"{tmp_path}/data"), widen=True
    )
    lake.transform()
    assert_same_rows(
        list_star(lake.store.read()), [row[:-1] for row in STORED_ROWS + ADDED_ROWS]
    )


def test_csv_star_refresh_appends_only_new_rows(spark, data_dir):
    assert_same_rows(refresh_csv_star(spark, data_dir), STORED_ROWS + ADDED_ROWS)


def test_csv_star_initial_load_recovers_from_failure_and_is_idempotent(
    spark, data_dir, tmp_path, monkeypatch
):
    parsed = parse_flat_files(
        Inputs(spark, data_dir).flat_files(),
        Quarantine(spark, f"{tmp_path}/quarantine"),
    )
    entries = wide_entries(*parsed.logs.values(), order=FILE_ORDER)
    star = CsvStar(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(flat_files.FACT_BUILDERS, POLLUTANTS_FACT, lambda *_: 1 / 0)
        star.continue_from(star.read(), entries)
    for _ in range(2):
        star.continue_from(star.read(), entries)
        assert [df.count() for df in star.read().values()] == [2, 1, 1, 2, 3]
    assert star.read()[WEATHER_FACT].columns == [
        *WEATHER_FACT.schema.names,
        "main_dew_point",
    ]
    assert star.read()[POLLUTANTS_FACT].columns == [
        *POLLUTANTS_FACT.schema.names,
        "pollution_components_pm1",
    ]


@pytest.mark.parametrize("data", ["sample_dir", "empty_dir"])
def test_migrated_keys_match_stdlib_parsers(spark, request, data):
    input_dir = request.getfixturevalue(data)
    expected = set()
    entry_counts = Counter()
    for file in read_table(input_dir, "flat_files"):
        name, text = file["table_name"], file["file_text"]
        if name.endswith("_log"):
            try:
                entry_counts[name] += sum(map(len, json.loads(text).values()))
            except ValueError:
                continue
        else:
            header, *records = csv.reader(text.splitlines())
            keys = [record[0] for record in records if len(record) == len(header)]
            expected |= {(name, int(float(key))) for key in keys if key[:1].isdigit()}
    expected |= {
        (name, entry_id)
        for name, count in entry_counts.items()
        for entry_id in range(count)
    }
    migrated_df, refreshed_df = map_concurrently(
        spark, [migrate_flat_files, refresh_csv_star], lambda job: job(spark, input_dir)
    ).values()
    assert_same_rows(migrated_df.select("table_name", "sk"), expected)
    assert (
        migrated_df.filter("table_name NOT LIKE '%log'")
        .subtract(refreshed_df)
        .isEmpty()
    )
