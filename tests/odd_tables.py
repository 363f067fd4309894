"""Generate small input tables dominated by edge cases. All data, including the corruption, is synthetic."""

from __future__ import annotations

import csv
import io
import json
from itertools import count
from random import Random

from airstar import schemas
from tests.rows import HOUR, START, from_epoch

SKEWED_CITY = "busy"
CITY_COORDINATES = {
    SKEWED_CITY: (10.0, 20.0),
    "Busy": (10.0, 20.0),
    " busy ": (10.2, 20.0),
    'a "b", c\\d': (10.4, 20.0),
    "café": (-33.5, 179.95),
    "café": (-33.5, -179.95),
    "\U0002000b~*": (89.95, 0.0),
    "Ａ.100%": (89.95, 180.0),
    "": (0.0000001, -5.0),
    "null": (45.0, 45.0),
    "weather only": (-45.0, 45.0),
    "pollution only": (-45.0, -45.0),
}
BAD_BODIES = [
    None,
    "",
    " \n\t",
    "null",
    "[]",
    "{}",
    "7",
    '{"dt": 1',
    '{"dt": 1} x',
    '{"dt": 1}}',
    "{}, {}",
    "<html>",
]
BAD_FIELDS = [
    "n/a",
    "2.5",
    " 1",
    "NaN",
    "1e999",
    "9" * 20,
    "2025-02-30 00:00:00",
    "2025-03-09T01:00:00",
    "yes",
    "0x1",
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    logs = {f"{feed}_log": _log(rng, feed) for feed in schemas.FEEDS}
    star_tables = _stored_star(rng)
    return {
        "city_list": [
            {"city_pos": 3 * n, "city": city}
            for n, city in enumerate([*CITY_COORDINATES, "unknown", SKEWED_CITY])
        ],
        "geocode_responses": _geocode_responses(rng),
        "feed_responses": _feed_responses(rng),
        "log_files": _log_files(rng),
        "staged_files": _staged_files(rng, star_tables),
        **logs,
        **{f"stored_{name}": rows for name, rows in star_tables.items()},
        "warehouse_rows": _warehouse_rows(rng, star_tables),
    }


def _warehouse_rows(rng: Random, star_tables: dict[str, list[dict]]) -> list[dict]:
    """Return star schema rows with some dropped and, except in the date dimension, some duplicated, altered or given null or unknown keys."""

    def make_corrupt_variants(row: dict) -> list[list[dict]]:
        key_col, *_, last_col = row
        return [
            [row, row],
            [row | {last_col: None}],
            [row | {key_col: None}],
            [row, row | {key_col: row[key_col] + 9001}],
        ]

    return [
        warehouse_row | {"table_name": name}
        for name, rows in star_tables.items()
        for row in rows
        for warehouse_row in rng.choice(
            [[row]] * 4
            + [[]]
            + ([] if name == schemas.DATE_DIM.name else make_corrupt_variants(row))
        )
    ]


def _corrupt_fields(rng: Random, value: object, replacement: object = None) -> object:
    """Return ``value`` with random elements at any depth set to ``replacement`` and random lists emptied."""
    if rng.random() < 0.02:
        return replacement
    if isinstance(value, dict):
        return {
            name: _corrupt_fields(rng, child, replacement)
            for name, child in value.items()
        }
    if isinstance(value, list):
        return (
            []
            if rng.random() < 0.03
            else [_corrupt_fields(rng, child, replacement) for child in value]
        )
    return value


def _main_measures(level: int) -> dict:
    values = [280.5 + level] * 4 + [1000 + level**2, 45 * level, 1, -1]
    return dict(zip(schemas.MAIN_MEASURES.names, values, strict=True))


def _components(level: int) -> dict:
    return dict.fromkeys(
        schemas.POLLUTANTS, [-9999.0, 0.0, 7.1, 8.3, 9.2, 250.0][level]
    ) | {"nh3": 0.1}


def _payload(rng: Random, feed: str, city: str) -> dict:
    dt = START + rng.randrange(-30, 60) * HOUR + rng.choice([0, 0, 1, 1800, HOUR - 1])
    lat, lon = CITY_COORDINATES[city]
    if feed == schemas.POLLUTION:
        aqi = rng.choice([0, 1, 4, 5, 5])
        first_reading = {
            "dt": dt,
            "main": {"aqi": aqi},
            "components": _components(rng.randrange(6)),
        }
        return {
            "coord": {"lon": lon, "lat": lat},
            "list": [first_reading, {"dt": 0}][: rng.randint(1, 2)],
        }
    conditions = [
        {"id": n, "main": "Bab"[n], "description": ["", "x, y", " z"][n]}
        for n in rng.sample(range(3), 2)
    ]
    return {
        "coord": {"lon": lon, "lat": lat},
        "weather": [condition | {"icon": rng.choice("dn")} for condition in conditions],
        "base": "masts",
        "main": _main_measures(rng.randrange(4)),
        "visibility": 10000,
        "dt": dt,
        "sys": {
            "country": "XA",
            "sunrise": rng.choice([0, START + 2 * HOUR]),
            "sunset": 4102444799,
        },
        "timezone": rng.choice([-34200] * 4 + [20700]),
    }


def _log(rng: Random, feed: str) -> list[dict]:
    cities = [
        city
        for city in CITY_COORDINATES
        if not city.endswith(" only") or city.startswith(feed)
    ]
    entries = []
    for entry_id in rng.sample(range(-50, 5000), 900):
        city = SKEWED_CITY if rng.random() < 0.34 else rng.choice(cities)
        payload = _corrupt_fields(rng, _payload(rng, feed, city))
        if entries and rng.random() < 0.05:
            city, payload = entries[-1]["city"], entries[-1]["payload"]
        city_pos = cities.index(city) // 2 + rng.choice([0] * 9 + [-3])
        ingested_at = from_epoch(START + entry_id * 40.25)
        entries.append(
            dict(
                entry_id=entry_id,
                city=city,
                city_pos=city_pos,
                ingested_at=ingested_at,
                payload=payload,
            )
        )
    return entries + rng.choices(entries, k=60) + [entries[0]] * 100


def _raw_payload(rng: Random, feed: str, city: str) -> dict:
    """Build a raw payload that may contain type mismatches and fields outside the schema."""
    fields = _payload(rng, feed, city).items()
    payload = {
        name: _corrupt_fields(rng, value, rng.choice([None, "n/a"]))
        for name, value in fields
    }
    extra_fields = [
        {
            "wind": {
                "gust": {"max": {"speed": rng.choice([1, 2.5])}},
                "calm": True,
                "none": {},
            }
        },
        {
            "maintenance": 5.0,
            "Main": 1,
            "main_Temp": 2,
            "main.x y`": 3,
            "main_note": "4",
            "pollution_extra": 1e3,
        },
        {"tags": [1, {"a": 2}], "rain": {"1h": rng.choice([1, "trace"])}, "rain_1h": 1},
    ]
    return payload | (rng.choice(extra_fields) if rng.random() < 0.3 else {})


def _response(rng: Random, response_id: int, content: object) -> dict:
    body = rng.choice(BAD_BODIES) if rng.random() < 0.12 else json.dumps(content)
    status = rng.choice([200] * 12 + [429, None])
    received_at = from_epoch(START + rng.random() * 9e3)
    return {
        "response_id": response_id,
        "received_at": received_at,
        "http_status": status,
        "body": body,
    }


def _geocode_responses(rng: Random) -> list[dict]:
    responses, ids = [], count()
    for city, (lat, lon) in [
        *zip(CITY_COORDINATES, reversed(CITY_COORDINATES.values()), strict=True),
        *CITY_COORDINATES.items(),
    ]:
        first_result = rng.choice(
            [{"lat": lat, "lon": lon}] * 8
            + [{"lat": lat}, {"lat": str(lat), "lon": int(lon)}, 5]
        )
        responses.append(
            {"city": city}
            | _response(rng, next(ids), [first_result, {"lat": 1, "lon": 1}])
        )
    return responses


def _feed_responses(rng: Random) -> list[dict]:
    responses = []
    for response_id in range(400):
        city, feed = rng.choice([*CITY_COORDINATES]), rng.choice(schemas.FEEDS)
        lat, lon = (_corrupt_fields(rng, degrees) for degrees in CITY_COORDINATES[city])
        request = {
            "run_at": from_epoch(START + rng.randrange(8) * HOUR),
            "feed": feed,
            "lat": lat,
            "lon": lon,
        }
        responses.append(
            request | _response(rng, response_id, _raw_payload(rng, feed, city))
        )
    return responses


def _log_files(rng: Random) -> list[dict]:
    def make_log_entry(feed: str, city: str) -> dict:
        timestamp = from_epoch(
            START + rng.randrange(12) * 9000 + rng.choice([0, 0.5])
        ).isoformat()
        timestamp_field = rng.choice(
            [{"timestamp": timestamp}] * 8
            + [{}, {"timestamp": "soon"}, {"timestamp": None}]
        )
        return timestamp_field | rng.choice(
            [{"data": _raw_payload(rng, feed, city)}] * 20 + [{}, {"data": '}]"}'}]
        )

    def make_file_text(feed: str) -> str:
        log = {
            city: [make_log_entry(feed, city) for _ in range(rng.randrange(5))]
            for city in rng.sample([*CITY_COORDINATES], 4)
        }
        malformed_entries = rng.choice(
            [{}] * 12 + [{"z": None}, {"z": [None]}, {"z": [{}, 1, {}]}, {"z": {}}]
        )
        json_text = json.dumps(
            log | malformed_entries,
            indent=rng.choice([None, 4]),
            ensure_ascii=rng.random() < 0.5,
        )
        truncated = json_text[: rng.randrange(len(json_text))]
        return rng.choice(
            [json_text] * 8
            + [
                truncated,
                truncated,
                json_text + json_text[-40:],
                rng.choice(BAD_BODIES[1:]),
            ]
        )

    feeds = rng.choices(schemas.FEEDS, k=70)
    return [
        {"file_id": 2 * n, "feed": feed, "file_text": make_file_text(feed)}
        for n, feed in enumerate(feeds)
    ]


def _stored_star(rng: Random) -> dict[str, list[dict]]:
    hours = [from_epoch(0)] + [from_epoch(START + hour * HOUR) for hour in range(-3, 5)]
    cities = [SKEWED_CITY, *list(CITY_COORDINATES)[:6], "", "gone"]

    def sample_foreign_key(dim_size: int) -> int | None:
        return rng.choice([*range(0, 2 * dim_size, 2)] * 3 + [None, 99])

    def make_weather_fact() -> tuple:
        measures = _main_measures(rng.randrange(4))
        return (
            sample_foreign_key(5),
            sample_foreign_key(3),
            sample_foreign_key(9),
            rng.choice([0, 12, None]),
            sample_foreign_key(10),
            *measures.values(),
            10000,
        )

    def make_pollutants_fact() -> tuple:
        return (
            sample_foreign_key(9),
            sample_foreign_key(5),
            sample_foreign_key(9) or 0,
            rng.choice([None, 1, 5]),
            *_components(rng.randrange(6)).values(),
        )

    rows_by_table = {
        schemas.DATE_DIM: [
            (
                hour,
                hour.date(),
                hour.year,
                hour.month,
                hour.day,
                f"{hour:%A}",
                hour.hour,
                hour.weekday() > 4,
            )
            for hour in [*hours, from_epoch(4102444800 - HOUR)]
        ],
        schemas.WEATHER_DIM: [
            (1, "a", "", "d"),
            (None,) * 4,
            (1, "B", " x ", "n"),
            (0, "B", '"', "\\"),
            (None,) * 4,
        ],
        schemas.LOCATION_DIM: [
            (
                city,
                rng.choice(["XA", "xa", None]),
                20.0,
                rng.choice([10.0, None]),
                -34200,
                "",
            )
            for city in cities
        ],
        schemas.WEATHER_FACT: [make_weather_fact() for _ in range(1500)],
        schemas.POLLUTANTS_FACT: [make_pollutants_fact() for _ in range(1500)],
    }
    return {
        table.name: [
            dict(zip(table.schema.names, (2 * n, *row), strict=True))
            for n, row in enumerate(rows)
        ]
        for table, rows in rows_by_table.items()
    }


def _staged_files(rng: Random, star_tables: dict[str, list[dict]]) -> list[dict]:
    def fuzz_value(value: object) -> object:
        if rng.random() < 0.002:
            return rng.choice(BAD_FIELDS)
        return (
            rng.choice([value] * 9 + [f"{value}.0", f"{value}e0", None])
            if type(value) is int
            else value
        )

    def make_file_text(rows: list[dict]) -> str:
        columns = list(rows[0])
        if rng.random() < 0.08:
            columns = [
                *rng.sample(columns, len(columns) - 1),
                "main_dew_point",
                columns[0],
            ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])
        )
        writer.writerow(columns)
        for row in rng.choices(rows, k=rng.randrange(12)):
            writer.writerow([fuzz_value(row.get(name, 1.5)) for name in columns])
        csv_text = buffer.getvalue()
        return rng.choice(
            [csv_text] * 30
            + [csv_text.rstrip()] * 8
            + [csv_text + "1,2", csv_text + '"1,2', ""]
        )

    file_counts = [1] * 40 + [0, 2]
    batch_tables = [
        (batch_id, name)
        for batch_id in range(40)
        for name in star_tables
        for _ in range(rng.choice(file_counts))
    ]
    return [
        {
            "file_id": n,
            "batch_id": batch_id,
            "target_table": name,
            "file_text": make_file_text(star_tables[name]),
        }
        for n, (batch_id, name) in enumerate(batch_tables)
    ]
