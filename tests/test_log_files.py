"""Tests for JSON log files keyed by city. The corrupt files are synthetic."""

import gzip
import json
import os
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import collect_list, concat, lit, pmod, xxhash64

from airstar.jobs import JOBS
from airstar.plans.landing import (
    export_files,
    import_files,
    imported_log,
    recover_entries,
    salvage_corrupt_logs,
)
from airstar.schemas import LOG_FILES, WEATHER
from airstar.sources.keyed_logs import FileRegistry, parse_log_files, scan_log_files
from airstar.sources.quarantine import Quarantine
from tests.compare import assert_same_rows, canonical_json, collect_stage_metrics
from tests.rows import (
    START,
    from_epoch,
    make_entry,
    make_df,
    read_table,
    settings,
    weather_log,
    write_tables,
)


def log_files(spark, *texts):
    return make_df(
        spark, LOG_FILES, [(n, WEATHER, text) for n, text in enumerate(texts)]
    )


def register_log_files(spark, folder):
    return FileRegistry(spark, f"{folder}/register").identify(
        scan_log_files(spark.read, f"{folder}/in", WEATHER)
    )


def parse_valid_log(text):
    try:
        log = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    is_dict_of_lists = isinstance(log, dict) and all(
        isinstance(entries, list) for entries in log.values()
    )
    return (
        log
        if is_dict_of_lists
        and all(
            isinstance(entry, dict) for entries in log.values() for entry in entries
        )
        else None
    )


def recoverable_entries(file_id, text):
    """Recover a corrupt log's entries by brute force, using the longest prefix that is valid with `]}` appended."""
    if parse_valid_log(text) is not None:
        return []
    candidates = (
        parse_valid_log(text[:end] + "]}")
        for end in range(len(text), 0, -1)
        if text[end - 1] == "}"
    )
    return [
        (
            file_id,
            city_pos,
            seq,
            city,
            (
                None
                if entry.get("data") is None
                else canonical_json(json.dumps(entry["data"]))
            ),
        )
        for city_pos, (city, entries) in enumerate(
            next(filter(None, candidates), {}).items()
        )
        for seq, entry in enumerate(entries)
    ]


def test_log_file_must_be_complete_json_object_with_arrays_of_objects(spark):
    texts_by_reason = {
        "empty": ["", " \n"],
        "malformed": [
            '{"a": [{}]',
            '{"a": [{}]} x',
            '{"a": [{}]}]}',
            '{"a": [{}]}, {}',
            '{"a": [{"data": tru}]}',
        ],
        "wrong_shape": [
            "null",
            '[{"a": [{}]}]',
            '{"a": null}',
            '{"a": {}}',
            '{"a": ""}',
            '{"a": [{}, null]}',
        ],
    }
    texts_by_reason["malformed"] += [
        '{"a": [{"other": {"b": NaN}}]}',
        "{'a': [{}]}",
        '{"a": [{},]}',
    ]
    texts_by_reason["wrong_shape"] += [
        '{"a": [{}], "b": [1]}',
        '{"a": [[{}]]}',
        '{"a": ["{}"]}',
        '{"a": [""]}',
    ]
    invalid_cases = [
        (reason, text) for reason, texts in texts_by_reason.items() for text in texts
    ]
    parsed = parse_log_files(
        log_files(spark, "{}", ' {"a": []}\n', *[text for _, text in invalid_cases])
    )
    assert parsed.entries.isEmpty()
    assert_same_rows(parsed.unreadable.select("verdict", "text"), invalid_cases)


def test_parsing_preserves_entry_positions_and_arbitrary_payloads(spark):
    payloads = [
        {"dt": START, "extra": [1.5, {"é": None}]},
        {"dt": 1.5},
        {"dt": str(START)},
        'a "text"',
        "{}",
        5,
        [],
    ]
    texts = [
        json.dumps({"z": [], 'é"': [{}, {"data": payload}]}) for payload in payloads
    ]
    entries = parse_log_files(log_files(spark, *texts)).entries.filter("seq = 1")
    expected = [
        (n, 1, 'é"', None if n else from_epoch(START), canonical_json(json.dumps(data)))
        for n, data in enumerate(payloads)
    ]
    assert_same_rows(
        entries.select("file_id", "city_pos", "city", "observed_at", "payload_json"),
        expected,
    )


def test_file_import_is_idempotent_and_partitions_by_ingest_date(spark, tmp_path):
    (tmp_path / "in").mkdir()
    entries = [{"timestamp": "2025-03-09T02:30:00.5", "data": {}}, {"data": {}}]
    (tmp_path / "in/sound.json").write_text(json.dumps({"a": entries}, indent=4))
    (tmp_path / "in/cut.json").write_text('{\n "a": [')
    log = imported_log(spark, f"{tmp_path}/log")
    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")
    for _ in range(2):
        import_files(register_log_files(spark, tmp_path), log, quarantine)
    assert_same_rows(
        log.read().select("seq", "ingested_at"),
        [(0, from_epoch(START + 9000.5)), (1, None)],
    )
    assert_same_rows(quarantine.read().select("text"), [('{\n "a": [',)])
    assert list(tmp_path.glob("log/*/ingest_date=2025-03-09/*.parquet"))


def test_imports_both_files_with_same_mtime_and_path_hash_collision(spark, tmp_path):
    short_hash = pmod(xxhash64(concat(lit(f"file:{tmp_path}/in/"), "id")), lit(1 << 30))
    collisions = (
        spark.range(200_000)
        .groupBy(short_hash)
        .agg(collect_list("id").alias("names"))
        .filter("size(names) = 2")
    )
    log = imported_log(spark, f"{tmp_path}/log")
    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")
    (tmp_path / "in").mkdir()
    for name, city in zip(collisions.first().names, "ab", strict=True):
        (tmp_path / f"in/{name}").write_text(json.dumps({city: [{}]}))
        os.utime(tmp_path / f"in/{name}", (START, START))
        import_files(register_log_files(spark, tmp_path), log, quarantine)
    assert_same_rows(log.read().select("file_id", "city"), [(0, "a"), (1, "b")])


def test_recovers_entries_after_truncation_or_corruption_at_every_offset(spark):
    valid_text = '{ "a]}\\"": [ {"data": {"s": "}]", "n": [{}]}} , {} ],"\\u00e9" :[],\n"c":[{"data":1}]}'
    offsets = range(len(valid_text) + 1)
    texts = [valid_text[:offset] for offset in offsets]
    texts += [
        valid_text[:offset] + token + valid_text[offset:]
        for offset in offsets
        for token in ("x", ",", "NaN", "1,", "}")
    ]
    expected = [
        entry for n, text in enumerate(texts) for entry in recoverable_entries(n, text)
    ]
    actual = recover_entries(log_files(spark, *texts)).select(
        "file_id", "city_pos", "seq", "city", "payload_json"
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir", "empty_dir"])
def test_salvage_corrupt_logs_matches_brute_force_recovery(spark, request, data):
    data_dir = request.getfixturevalue(data)
    files = read_table(data_dir, "log_files")
    expected = [
        entry
        for file in files
        for entry in recoverable_entries(file["file_id"], file["file_text"])
    ]
    actual = salvage_corrupt_logs(spark, data_dir).select(
        "file_id", "city_pos", "seq", "city", "payload_json"
    )
    assert_same_rows(actual, expected)


def test_export_limits_entries_per_file_and_preserves_log_order(spark, tmp_path):
    entries = [
        make_entry(9 - n, city, {"dt": 9 - n}, city_pos="za".index(city))
        for n, city in enumerate("aaaaz")
    ]
    export_files(
        weather_log(spark, *entries, entries[0]), str(tmp_path), entries_per_file=3
    )
    logs = [json.loads(path.read_text()) for path in tmp_path.glob("*/part-*")]
    timestamps = [
        [(city, [entry["data"]["dt"] for entry in log[city]]) for city in log]
        for log in logs
    ]
    assert sorted(timestamps) == [[("a", [8, 9])], [("z", [5]), ("a", [6, 7])]]


def test_export_shuffles_payloads_twice_and_batches_entries_across_partitions(
    spark, tmp_path
):
    entries = [
        make_entry(n, "a", {"dt": n, "base": Random(n).randbytes(500).hex()})
        for n in range(500)
    ]
    log = weather_log(spark, *entries, *entries[::50]).withColumn("city_pos", lit(0))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        stages = collect_stage_metrics(
            spark, lambda: export_files(log, str(tmp_path), entries_per_file=100)
        )
    assert sum(stage.shuffleWriteBytes() > 200_000 for stage in stages) == 2
    logs = [json.loads(path.read_text()) for path in tmp_path.glob("*/part-*")]
    timestamps = sorted([entry["data"]["dt"] for entry in log["a"]] for log in logs)
    assert timestamps == [
        list(range(start, start + 100)) for start in range(0, 500, 100)
    ]


def test_export_job_writes_gzip_files(spark, tmp_path):
    logs = {
        "weather_log": [make_entry(1, "a", None)],
        "pollution_log": [make_entry(1, "b", None)],
    }
    files = JOBS["export_keyed_logs"](
        spark, write_tables(tmp_path, **logs)
    ).inputFiles()
    texts = [
        gzip.decompress(Path(file.removeprefix("file://")).read_bytes())
        for file in files
    ]
    assert sorted(list(json.loads(text)) for text in texts) == [["a"], ["b"]]
