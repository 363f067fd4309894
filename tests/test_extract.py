"""Tests for API polling and ingestion into the raw logs."""

import io
from datetime import timedelta
from itertools import pairwise
from urllib.error import HTTPError

import pytest

from airstar.plans.extract import (
    CachingGeocoder,
    extract,
    list_landed_polls,
    geocode_cities,
    poll_outcomes,
    load_recorded_service,
)
from airstar.schemas import CITY_LIST, FEEDS, POLLUTION, WEATHER
from airstar.sources import live_service
from airstar.sources.inputs import Inputs
from airstar.sources.live_service import LiveService
from airstar.sources.quarantine import Quarantine
from airstar.sources.raw_logs import RawLogs
from tests.compare import (
    assert_same_rows,
    read_folder_contents,
    final_plan,
    normalized_rows,
    run_spec,
)
from tests.fake_service import fake_service
from tests.rows import START, from_epoch, make_df, read_table


def test_live_service_requires_access_key():
    with pytest.raises(ValueError, match="access key"):
        LiveService("https://feeds.invalid", "")


def test_live_polls_are_written_to_both_logs_or_neither(spark, tmp_path):
    names = [
        "good",
        "twin",
        "throttled",
        "garbled",
        "São & Co",
        "silent",
        "unknown",
        "good",
    ]
    service = fake_service(tmp_path / "calls", now=START + 59)
    logs = RawLogs(spark, f"{tmp_path}/logs")
    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")
    extract(
        make_df(spark, CITY_LIST, list(enumerate(names))),
        service,
        service,
        logs,
        quarantine,
    )

    expected = [
        (0, "good", 0, from_epoch(START)),
        (1, "twin", 1, from_epoch(START)),
        (2, "São & Co", 4, from_epoch(START)),
    ]
    for feed in FEEDS:
        assert_same_rows(
            logs.read(feed).select("entry_id", "city", "city_pos", "run_at"), expected
        )
    assert_same_rows(
        logs.read(WEATHER).select("payload.main.temp").distinct(), [(280.0,)]
    )
    assert_same_rows(
        quarantine.read().drop("source_id"), [("feed_responses", "malformed", "<html>")]
    )
    calls = (tmp_path / "calls").read_text().splitlines()
    assert len(calls) == len(set(calls)) == 7 + 4 * len(FEEDS)


def test_caching_geocoder_retries_only_unresolved_cities(spark, tmp_path):
    geocoder = CachingGeocoder(
        spark, fake_service(tmp_path / "calls"), f"{tmp_path}/places"
    )
    for names in (["good", "silent", "garbled"], ["good", "silent", "twin"]):
        cities = geocode_cities(
            make_df(spark, CITY_LIST, list(enumerate(names))), geocoder
        )
    assert_same_rows(
        cities.select("city", "lat"), [("good", 1.0), ("silent", None), ("twin", 1.0)]
    )
    assert len((tmp_path / "calls").read_text().splitlines()) == 3 + 2


def test_geocoding_is_rate_limited_and_does_not_leak_access_key(spark, tmp_path):
    service = fake_service(
        tmp_path / "calls",
        connections=1,
        lookup_pause=live_service.LOOKUP_PAUSE_SECONDS,
    )
    cities = geocode_cities(
        make_df(spark, CITY_LIST, list(enumerate(["good", "silent", "unknown"]))),
        service,
    )
    expected = [("good", 200, True), ("silent", None, False), ("unknown", 200, False)]
    assert_same_rows(cities.select("city", "http_status", "located"), expected)
    timestamps = normalized_rows(cities.select("received_at"))
    assert all(
        later - earlier >= timedelta(seconds=0.2)
        for (earlier,), (later,) in pairwise(timestamps)
    )
    assert "made-up" not in final_plan(cities) + repr(service)


def test_live_responses_are_interchangeable_with_recorded_responses(spark, tmp_path):
    coordinates = make_df(spark, "lat double, lon double", [(1.0, 0.0), (2.0, 0.0)])
    polls = poll_outcomes(fake_service(tmp_path / "calls").poll(coordinates))
    assert_same_rows(
        polls.select("lat", "pollution_status", "complete"),
        [(1.0, 200, True), (2.0, 429, False)],
    )


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "slow down", {}, io.BytesIO("später".encode()))

    monkeypatch.setattr(live_service, "urlopen", raise_http_error)
    assert live_service.http_get("https://feeds.invalid") == (429, "später")


def test_partial_log_write_is_not_visible_and_reruns_are_idempotent(
    spark, odd_dir, tmp_path
):
    inputs = Inputs(spark, odd_dir)
    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")

    def run_extract(logs):
        extract(inputs.city_list(), *load_recorded_service(inputs), logs, quarantine)

    def raise_interrupted(*_):
        raise InterruptedError

    failing_logs, logs = (
        RawLogs(spark, f"{tmp_path}/logs", base=inputs.log_path) for _ in range(2)
    )
    failing_logs.tables[POLLUTION].append = raise_interrupted
    with pytest.raises(InterruptedError):
        run_extract(failing_logs)
    assert list_landed_polls(logs).filter("run_at IS NOT NULL").isEmpty()

    run_extract(logs)
    files_before = read_folder_contents(tmp_path)
    quarantined = normalized_rows(quarantine.read())
    run_extract(logs)
    assert files_before.items() <= read_folder_contents(tmp_path).items()
    assert_same_rows(
        list_landed_polls(logs).filter("run_at IS NOT NULL"),
        run_spec(odd_dir, "extract_polls"),
    )
    assert quarantined == normalized_rows(quarantine.read())
    bodies = {
        (name, row["response_id"]): row["body"]
        for name, *_ in quarantined
        for row in read_table(odd_dir, name)
    }
    assert quarantined and all(
        text == bodies[name, response_id] for name, response_id, _, text in quarantined
    )

    run_times_by_id = [
        run_at
        for _, run_at in normalized_rows(
            logs.read(WEATHER).select("entry_id", "run_at")
        )
    ]
    assert run_times_by_id == [
        run_at for (run_at,) in normalized_rows(logs.read(WEATHER).select("run_at"))
    ]
