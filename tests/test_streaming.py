"""Tests for streaming jobs across restarts, batch replays and late data. Malformed files are synthetic test data."""

import json
import os
import re
from dataclasses import replace
from functools import partial
from itertools import count
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from airstar.plans.transform import list_star
from airstar.schemas import FEED_RESPONSES, FEEDS, LOG_SCHEMAS, POLLUTION, WEATHER
from airstar.sources.inputs import Inputs
from airstar.streaming import refresh as refresh_module
from airstar.streaming.backfill import backfill_in_order, backfill_logs
from airstar.streaming.ingest import LogFileImport, PollPairing
from airstar.streaming.monitors import Alerts, DailyAirQuality, LatestConditions
from airstar.streaming.refresh import StarRefresh, incremental_refresh
from airstar.streaming.runner import StreamJob, run_periodically
from tests.compare import assert_same_rows, final_plan, normalized_rows
from tests.rows import (
    HOUR,
    START,
    arrow_table,
    from_epoch,
    make_entry,
    make_observation,
    make_reading,
    settings,
)


class Inbox:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.numbers = count()
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def deliver(self, *rows):
        pq.write_table(
            arrow_table(self.schema, rows),
            self.folder / f"{next(self.numbers)}.parquet",
        )


def run_with_crash_after_write(job, tmp_path):
    """Fail the job right after it writes a batch, then restart it so Spark replays the already written batch."""

    def write_then_fail(batch_df, batch_id):
        job.write_batch(batch_df, batch_id)
        raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        replace(job, write_batch=write_then_fail).catch_up(f"{tmp_path}/progress")
    job.catch_up(f"{tmp_path}/progress")


def test_daily_aggregates_include_late_entries_and_ignore_duplicates(spark, tmp_path):
    source = Inbox(spark, tmp_path / "log", LOG_SCHEMAS[POLLUTION])
    daily_quality = DailyAirQuality(spark, str(tmp_path))
    job = daily_quality.job(source.stream)
    source.deliver(
        make_entry(1, "a", make_reading(0, pm2_5=10.0)),
        make_entry(2, "a", make_reading(START, pm2_5=-9999.0)),
    )
    run_with_crash_after_write(job, tmp_path)
    source.deliver(
        make_entry(1, "a", make_reading(0, pm2_5=10.0)),
        make_entry(3, "a", make_reading(60, aqi=4, pm2_5=20.0)),
    )
    job.catch_up(f"{tmp_path}/progress")
    assert_same_rows(
        daily_quality.read(),
        [
            ("a", from_epoch(0).date(), 2, 15.0, 20.0, 4),
            ("a", from_epoch(START).date(), 1, None, None, 2),
        ],
    )


def test_latest_conditions_ignore_older_entries_after_replay(spark, tmp_path):
    weather, pollution = (
        Inbox(spark, tmp_path / feed, LOG_SCHEMAS[feed]) for feed in FEEDS
    )
    latest = LatestConditions(spark, str(tmp_path))
    job = latest.job(weather.stream, pollution.stream)
    weather.deliver(make_entry(1, "a", make_observation(START, condition=7)))
    run_with_crash_after_write(job, tmp_path)
    weather.deliver(make_entry(2, "a", make_observation(START - 1, condition=8)))
    pollution.deliver(make_entry(1, "a", make_reading(0)))
    job.catch_up(f"{tmp_path}/progress")
    assert_same_rows(
        latest.read(),
        [("a", from_epoch(START), 7, 280.0, None, from_epoch(0), 2, 10.0)],
    )


def test_late_readings_extend_and_merge_alerts(spark, tmp_path):
    source = Inbox(spark, tmp_path / "log", LOG_SCHEMAS[POLLUTION])
    alerts = Alerts(spark, str(tmp_path))
    job = alerts.job(source.stream)

    def make_max_aqi_entries(*hours):
        return [
            make_entry(hour, "a", make_reading(hour * HOUR, aqi=5, pm2_5=float(hour)))
            for hour in hours
        ]

    def get_alert_intervals():
        return [
            (start.hour, end.hour, entry_count, peak)
            for _, start, end, entry_count, peak in normalized_rows(alerts.read())
        ]

    source.deliver(*make_max_aqi_entries(2, 4, 9))
    job.catch_up(f"{tmp_path}/progress")
    assert get_alert_intervals() == [(2, 2, 1, 2.0), (4, 4, 1, 4.0), (9, 9, 1, 9.0)]
    source.deliver(*make_max_aqi_entries(1, 3, 9))
    run_with_crash_after_write(job, tmp_path)
    assert get_alert_intervals() == [(1, 4, 4, 4.0), (9, 9, 1, 9.0)]


def test_pairing_keeps_unmatched_responses_across_restarts_and_writes_each_poll_once(
    spark, tmp_path
):
    responses = Inbox(spark, tmp_path / "responses", FEED_RESPONSES)
    pairing = PollPairing(spark, str(tmp_path))
    batches = [
        [(1, WEATHER, 500), (2, WEATHER, 200), (3, POLLUTION, 429)],
        [(4, WEATHER, 200), (5, POLLUTION, 200)],
        [(6, WEATHER, 200), (7, POLLUTION, 200)],
    ]
    snapshots = []
    for batch in batches:
        responses.deliver(
            *[
                (n, from_epoch(START), feed, 1.0, 2.0, from_epoch(9 - n), status, "{}")
                for n, feed, status in batch
            ]
        )
        run_with_crash_after_write(pairing.job(responses.stream), tmp_path)
        polls_df = pairing.landed.read()
        snapshots.append(
            normalized_rows(
                polls_df.select(
                    "weather_response_id", "pollution_response_id", "landed_at"
                )
            )
        )
    assert snapshots == [[], [(2, 5, from_epoch(7))], [(2, 5, from_epoch(7))]]


def test_watched_folder_ingests_each_entry_exactly_once(spark, tmp_path):
    def write_input_file(name, text, mtime):
        (tmp_path / "in" / name).write_text(text)
        os.utime(tmp_path / "in" / name, (mtime, mtime))

    def make_log_json(*entries):
        return json.dumps(
            {
                "a": [
                    {"timestamp": timestamp, "data": {"dt": dt}}
                    for timestamp, dt in entries
                ]
            },
            indent=4,
        )

    (tmp_path / "in").mkdir()
    importer = LogFileImport(spark, str(tmp_path))
    job = importer.watch(f"{tmp_path}/in", WEATHER)
    write_input_file("b.json", make_log_json(("2025-03-09T02:00:00", 1)), START)
    write_input_file("a.json", make_log_json(("2025-03-09T02:00:00", 2)), START + 1)
    job.catch_up(f"{tmp_path}/progress")
    write_input_file(
        "c.json",
        make_log_json(
            ("2025-03-09T02:00:00.000", 3), ("2025-04-01T00:00:00", 4), (None, 5)
        ),
        START + 2,
    )
    write_input_file("d.json", '{"a": [', START + 3)
    run_with_crash_after_write(job, tmp_path)

    assert_same_rows(
        importer.log.read().select("observed_at"), [(from_epoch(1),), (from_epoch(4),)]
    )
    assert_same_rows(importer.undated.read().select("observed_at"), [(from_epoch(5),)])
    assert_same_rows(importer.quarantine.read().select("text"), [('{"a": [',)])


def test_refresh_backfills_history_for_new_cities_and_conditions(spark, tmp_path):
    weather, pollution = (
        Inbox(spark, tmp_path / feed, LOG_SCHEMAS[feed]) for feed in FEEDS
    )
    refresh = StarRefresh(spark, str(tmp_path))
    job = refresh.job(weather.stream, pollution.stream)

    def get_city_conditions(star_rows, table):
        return sorted(
            (city, condition)
            for name, _, city, condition, *_ in star_rows
            if name == table
        )

    weather.deliver(
        make_entry(1, "both", make_observation(condition=1)),
        make_entry(2, "weather first", make_observation(dt=None)),
    )
    pollution.deliver(
        make_entry(1, "both", make_reading(0)),
        make_entry(2, "pollution first", make_reading(HOUR)),
    )
    job.catch_up(f"{tmp_path}/progress")
    initial_rows = normalized_rows(list_star(refresh.store.read()))
    assert (
        get_city_conditions(initial_rows, "weather_fact")
        == get_city_conditions(initial_rows, "pollutants_fact")
        == [("both", 1)]
    )

    weather.deliver(
        make_entry(3, "both", make_observation(condition=2)),
        make_entry(4, "pollution first", make_observation()),
    )
    pollution.deliver(
        make_entry(3, "both", make_reading(1)), make_entry(4, "weather first", None)
    )
    run_with_crash_after_write(job, tmp_path)
    updated_rows = normalized_rows(list_star(refresh.store.read()))
    assert set(initial_rows) < set(updated_rows)
    assert get_city_conditions(updated_rows, "pollutants_fact") == [
        ("both", 1),
        ("both", 2),
        ("pollution first", 1),
    ]
    assert get_city_conditions(updated_rows, "weather_fact") == [
        ("both", 1),
        ("both", 2),
        ("pollution first", 1),
        ("weather first", 1),
    ]


def test_new_condition_scans_only_affected_city_bucket(spark, tmp_path, monkeypatch):
    weather, pollution = (
        Inbox(spark, tmp_path / feed, LOG_SCHEMAS[feed]) for feed in FEEDS
    )
    refresh = StarRefresh(spark, str(tmp_path))
    job = refresh.job(weather.stream, pollution.stream)
    weather.deliver(
        *[make_entry(n, f"city {n}", make_observation()) for n in range(20)]
    )
    pollution.deliver(*[make_entry(n, f"city {n}", make_reading()) for n in range(20)])
    job.catch_up(f"{tmp_path}/progress")

    scanned_dfs = []
    original_of_cities = refresh_module.of_cities
    monkeypatch.setattr(
        refresh_module,
        "of_cities",
        lambda df, cities: scanned_dfs.append(df) or original_of_cities(df, cities),
    )
    weather.deliver(make_entry(20, "city 7", make_observation(condition=2)))
    job.catch_up(f"{tmp_path}/progress")
    assert [df.count() for df in refresh.store.read().values()] == [1, 2, 20, 21, 21]
    assert sorted(df.count() for df in scanned_dfs) == [1, 1, 2]
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plans = [final_plan(df) for df in scanned_dfs]
    assert all(
        re.search(r"PushedFilters: \[[^\]]*EqualTo\(city_bucket", plan)
        for plan in plans
    )


def split_logs_into_files(spark, data_dir, folder, num_files):
    for feed in FEEDS:
        log_df = Inputs(spark, data_dir).log(feed)
        log_df.repartition(num_files).write.parquet(
            f"{folder}/{feed}_log.parquet/year=2025"
        )
    return Inputs(spark, folder)


@pytest.fixture
def starts(monkeypatch):
    """Record the checkpoint path each time a stream is started."""
    checkpoint_paths = []
    original_catch_up = StreamJob.catch_up
    monkeypatch.setattr(
        StreamJob,
        "catch_up",
        lambda job, path: checkpoint_paths.append(path) or original_catch_up(job, path),
    )
    return checkpoint_paths


@pytest.mark.parametrize(
    ("files", "batch_bytes", "expected_batches"),
    [(1, 1, 3), (12, 10**9, 3), (4, 1, 12)],
)
def test_backfill_reads_bounded_batches_without_copying_files(
    spark, odd_dir, tmp_path, files, batch_bytes, expected_batches
):
    inputs = split_logs_into_files(spark, odd_dir, tmp_path / "data", files)
    batches = []

    def make_job(log_df):
        return StreamJob(
            log_df.select("entry_id"),
            lambda batch_df, _: batches.append(normalized_rows(batch_df)),
        )

    for _ in range(2):
        backfill_logs(make_job, inputs, f"{tmp_path}/progress", [WEATHER], batch_bytes)
    assert len(batches) == expected_batches and all(batches)
    assert_same_rows(sum(batches, []), inputs.log(WEATHER).select("entry_id"))
    assert not list(tmp_path.glob("progress/**/*.parquet"))


def test_ordered_backfill_preserves_order_across_files_and_resumes_after_failure(
    spark, tmp_path
):
    source_df, batches = spark.range(900), {}
    source_df.repartition(5).write.parquet(f"{tmp_path}/table")

    def write_batch(batch_df, batch_id):
        is_first_attempt = batch_id not in batches
        batches[batch_id] = normalized_rows(batch_df)
        if is_first_attempt and batch_id == 2:
            raise InterruptedError

    def run_backfill():
        make_job = partial(StreamJob, write_batch=write_batch)
        backfill_in_order(
            make_job,
            spark,
            f"{tmp_path}/table",
            source_df.schema,
            f"{tmp_path}/progress",
            batch_bytes=1200,
        )

    with pytest.raises(StreamingQueryException):
        run_backfill()
    run_backfill()
    assert list(batches) == list(range(len(batches))) and len(batches) > 3
    assert sum(batches.values(), []) == normalized_rows(source_df) and max(
        map(len, batches.values())
    ) < 1.2 * 900 / len(batches)


def test_periodic_action_repeats_until_stopped(spark, tmp_path):
    run_counter, third_run_event = count(1), Event()
    query = run_periodically(
        spark,
        lambda: next(run_counter) == 3 and third_run_event.set(),
        f"{tmp_path}/clock",
        every="100 milliseconds",
    )
    try:
        assert third_run_event.wait(timeout=60)
    finally:
        query.stop()
