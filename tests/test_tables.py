"""Tests for stored tables: atomic writes, commit replays, schema evolution and CSV round trips."""

from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import CALL_COMMAND_NAME
from pyspark.sql.functions import col, raise_error, when

from airstar.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, STRING, TIMESTAMP, struct
from airstar.sources.filesystem import FileSystem
from airstar.sources.formats import CSV
from airstar.sources.tables import AppendTable, KeyedTable, SnapshotTable
from tests.compare import assert_same_rows, read_folder_contents, normalized_rows
from tests.rows import HOUR, START, from_epoch, make_df

ID_NAME_SCHEMA = struct(id=BIGINT, name=STRING)


def create_failing_df(spark):
    return spark.range(0, 8, 1, 4).withColumn(
        "name", when(col("id") == 7, raise_error("stop")).otherwise("x")
    )


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = AppendTable(
        spark, f"{tmp_path}/table", ID_NAME_SCHEMA, base=f"{tmp_path}/nothing"
    )
    assert table.read().schema == ID_NAME_SCHEMA
    assert table.read().count() == table.next_value("id") == 0


def test_append_extends_base_table_without_modifying_existing_files(spark, tmp_path):
    make_df(spark, ID_NAME_SCHEMA, [(7, "base")]).write.parquet(f"{tmp_path}/base")
    table = AppendTable(
        spark, f"{tmp_path}/table", ID_NAME_SCHEMA, base=f"{tmp_path}/base"
    )
    assert table.next_value("id") == 8
    table.append(make_df(spark, ID_NAME_SCHEMA, [(8, "first")]))
    files_before = read_folder_contents(tmp_path)
    snapshot_df = table.read()
    table.append(make_df(spark, ID_NAME_SCHEMA, [(9, "second")]).select("name", "id"))
    table.append(make_df(spark, ID_NAME_SCHEMA, []))
    assert files_before.items() <= read_folder_contents(tmp_path).items()
    assert_same_rows(snapshot_df, [(7, "base"), (8, "first")])
    assert_same_rows(table.read(), [(7, "base"), (8, "first"), (9, "second")])
    assert_same_rows(
        spark.read.parquet(table.path), [(8, "first", 0), (9, "second", 1)]
    )
    assert table.next_value("id") == 10


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    append_table = AppendTable(spark, f"{tmp_path}/log", ID_NAME_SCHEMA)
    snapshot_table = SnapshotTable(spark, f"{tmp_path}/copy", ID_NAME_SCHEMA)
    for table, write in (
        (append_table, append_table.append),
        (snapshot_table, snapshot_table.replace),
    ):
        write(make_df(spark, ID_NAME_SCHEMA, [(1, "kept")]))
        with pytest.raises(Exception, match="stop"):
            write(create_failing_df(spark))
        assert_same_rows(table.read(), [(1, "kept")])


def test_only_latest_commit_can_be_replayed(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), ID_NAME_SCHEMA)
    for commit_id in (9, 10, 10):
        table.append(make_df(spark, ID_NAME_SCHEMA, [(commit_id, "x")]), commit_id)
    assert_same_rows(table.read(), [(9, "x"), (10, "x")])
    assert_same_rows(table.read(before=10), [(9, "x")])
    with pytest.raises(ValueError, match="another checkpoint"):
        table.append(make_df(spark, ID_NAME_SCHEMA, []), 0)


def test_publish_fails_if_destination_exists(spark, tmp_path):
    for name in ("mine", "theirs"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        FileSystem(spark, str(tmp_path)).publish(
            f"{tmp_path}/mine", f"{tmp_path}/theirs"
        )


def test_only_commits_from_current_run_can_be_rolled_back(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), ID_NAME_SCHEMA).replace(
        make_df(spark, ID_NAME_SCHEMA, [(1, "earlier run")])
    )
    table = SnapshotTable(spark, str(tmp_path), ID_NAME_SCHEMA)
    table.replace(make_df(spark, ID_NAME_SCHEMA, [(2, "this run")]))
    table.withdraw()
    with pytest.raises(PermissionError):
        table.withdraw()
    assert_same_rows(table.read(), [(1, "earlier run")])


def test_schema_evolution_adds_and_retains_columns(spark, tmp_path):
    def open_table():
        return AppendTable(spark, str(tmp_path), struct(id=BIGINT), widening=True)

    open_table().append(make_df(spark, "id bigint, a double", [(1, 0.5)]))
    open_table().append(make_df(spark, "b double, id bigint", [(1.5, 2)]))
    assert_same_rows(open_table().read(), [(1, 0.5, None), (2, None, 1.5)])


def test_snapshot_can_be_overwritten_from_its_own_rows(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), ID_NAME_SCHEMA)
    table.replace(make_df(spark, ID_NAME_SCHEMA, [(1, "a"), (2, "b")]))
    table.replace(table.read().filter("id = 2"))
    assert_same_rows(table.read(), [(2, "b")])


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_NAME_SCHEMA, ["id"], full_every=2)
    change_schema = struct(ID_NAME_SCHEMA, is_removed=BOOLEAN)
    table.upsert(make_df(spark, ID_NAME_SCHEMA, [(1, "a"), (2, "b"), (None, "c")]), 0)
    table.upsert(make_df(spark, change_schema, [(1, None, False), (2, "b", True)]), 1)
    table.upsert(make_df(spark, ID_NAME_SCHEMA, [(3, "d")]), 2)
    table.upsert(make_df(spark, ID_NAME_SCHEMA, [(2, "back")]), 3)
    table.upsert(make_df(spark, ID_NAME_SCHEMA, [(2, "replayed")]), 3)
    assert_same_rows(table.read(before=0), [])
    assert_same_rows(table.read(before=2), [(1, None), (None, "c")])
    assert_same_rows(table.read(), [(1, None), (2, "back"), (3, "d"), (None, "c")])
    assert spark.read.parquet(table.commit_path(2)).count() == 3


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    schema = struct(
        id=BIGINT, text=STRING, number=DOUBLE, flag=BOOLEAN, day=DATE, time=TIMESTAMP
    )
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        "\\N",
        "null",
        "#",
        "\t",
        "\x00",
    ]
    texts += ["e\u0301\U0002000b", "\n", "a\r\nb", "a\r", "\ufeff"]
    dst_gap_values = date(2025, 3, 9), from_epoch(START + 2 * HOUR)
    rows = [
        (n, text, 0.1 * 10.0 ** (3 * n - 9), n > 3, *dst_gap_values)
        for n, text in enumerate(texts)
    ]
    rows.append((2**63 - 1, None, None, None, None, None))
    table = SnapshotTable(spark, str(tmp_path), schema, CSV)
    table.replace(make_df(spark, schema, rows).coalesce(1))
    assert normalized_rows(table.read()) == rows

    [csv_path] = Path(table.commit_path(0)).glob("*.csv")
    lines = csv_path.read_text().splitlines()
    assert lines[0] == "id,text,number,flag,day,time"
    assert lines[7] == '6,"a,""b""",1.0E8,True,2025-03-09,2025-03-09 02:00:00'


def test_listing_commits_uses_bounded_number_of_jvm_calls(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), ID_NAME_SCHEMA)
    gateway = spark.sparkContext._gateway._gateway_client
    calls = []
    for commit_id in range(500):
        Path(table.commit_path(commit_id)).mkdir()
    original_send = gateway.send_command
    monkeypatch.setattr(
        gateway,
        "send_command",
        lambda command, **kwargs: calls.append(command)
        or original_send(command, **kwargs),
    )
    assert list(table.commits()) == list(reversed(range(500)))
    assert sum(command.startswith(CALL_COMMAND_NAME) for command in calls) < 20
