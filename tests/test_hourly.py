"""End-to-end pipeline tests using the Python API and the CLI."""

import gzip
import json

import pyarrow.parquet as pq
import pytest

from airstar import cli
from airstar.jobs import JOBS
from airstar.plans.extract import load_recorded_service
from airstar.plans.hourly import Lake
from airstar.plans.migrate import scan_csv_if_exists
from airstar.plans.transform import list_star
from airstar.schemas import POLLUTANTS_FACT, STAR_TABLES, WEATHER_FACT
from airstar.sources.inputs import Inputs
from airstar.sources.warehouse import CatalogWarehouse
from airstar.streaming.refresh import IncrementalLake, incremental_hourly_run
from tests.compare import assert_same_rows, read_folder_contents, run_spec
from tests.fake_service import ACCESS_KEY, fake_service
from tests.rows import HOUR, START, make_observation, make_reading


def test_stage_failure_aborts_run_and_rerun_recovers(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    warehouse = CatalogWarehouse.new_in(spark, str(tmp_path))

    def raise_interrupted(*_):
        raise InterruptedError

    failing_lake = Lake(spark, str(tmp_path), base=inputs)
    failing_lake.store[WEATHER_FACT].append = raise_interrupted
    with pytest.raises(InterruptedError):
        failing_lake.run(inputs.city_list(), *load_recorded_service(inputs), warehouse)
    assert spark.catalog.listTables(warehouse.database) == []

    star = Lake(spark, str(tmp_path)).run(
        inputs.city_list(), *load_recorded_service(inputs), warehouse
    )
    assert_same_rows(list_star(star), run_spec(odd_dir, "hourly_run"))


def test_lake_rejects_missing_or_changed_base_path(spark, odd_dir, empty_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        Lake(spark, str(tmp_path), Inputs(spark, f"{odd_dir}/mistyped"))
    Lake(spark, str(tmp_path), Inputs(spark, odd_dir))
    Lake(spark, str(tmp_path), Inputs(spark, f"file:{odd_dir}/"))
    with pytest.raises(ValueError, match="was started from"):
        Lake(spark, str(tmp_path), Inputs(spark, empty_dir))


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_incremental_run_matches_full_run_and_preserves_existing_keys(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    actual = incremental_hourly_run(spark, data_dir)
    expected = run_spec(data_dir, "hourly_run")
    assert_same_rows(actual.drop("sk", "stored_sk"), expected.drop_columns("sk"))
    assert_same_rows(
        actual.select("table_name", "sk"), expected.select(["table_name", "sk"])
    )
    existing_rows = run_spec(data_dir, "publish_star").select(
        ["table_name", "sk", "measure"]
    )
    assert_same_rows(
        actual.filter("stored_sk IS NOT NULL").select(
            "table_name", "stored_sk", "measure"
        ),
        existing_rows,
    )


def test_cli_incremental_runs_and_compaction(spark, tmp_path, monkeypatch):
    database = CatalogWarehouse.new_in(spark, str(tmp_path)).database
    command = ["run", f"{tmp_path}/lake", "--incremental", "--database", database]
    command += [
        "--service-url",
        "https://feeds.invalid",
        "--city",
        "good",
        "--city",
        "throttled",
    ]
    with pytest.raises(SystemExit):
        monkeypatch.delenv(cli.ACCESS_KEY_ENV_VAR, raising=False)
        cli.main(command, spark)

    monkeypatch.setenv(cli.ACCESS_KEY_ENV_VAR, ACCESS_KEY)
    services = iter(
        [fake_service(tmp_path / "calls", now) for now in (START, START + HOUR)]
    )
    monkeypatch.setattr(cli, "LiveService", lambda *_: next(services))
    for expected in ([1, 1, 1, 1, 1], [2, 2, 1, 2, 4]):
        cli.main(command, spark)
        assert [
            spark.table(f"{database}.{table.name}").count() for table in STAR_TABLES
        ] == expected
    assert not read_folder_contents(tmp_path / "lake/staging")

    cli.main(
        ["compact", f"{tmp_path}/lake", f"{tmp_path}/merged", "--incremental"], spark
    )
    compacted_lake = Lake(
        spark, f"{tmp_path}/next", Inputs(spark, f"{tmp_path}/merged")
    )
    compacted_lake.transform()
    for table, df in compacted_lake.store.read().items():
        assert_same_rows(df, spark.table(f"{database}.{table.name}"))
        assert len(df.inputFiles()) == 1


def test_extract_fails_when_no_request_gets_a_response(spark, tmp_path, monkeypatch):
    monkeypatch.setenv(cli.ACCESS_KEY_ENV_VAR, ACCESS_KEY)
    monkeypatch.setattr(cli, "LiveService", lambda *_: fake_service(tmp_path / "calls"))
    with pytest.raises(ConnectionError):
        cli.main(
            [
                "extract",
                f"{tmp_path}/lake",
                "--service-url",
                "https://feeds.invalid",
                "--city",
                "silent",
            ],
            spark,
        )


def test_cli_migration_preserves_surrogate_keys_and_supports_appends(spark, tmp_path):
    files = {
        "date_dim.csv": "date_sk,date_time,is_weekend\n4,2025-03-09 00:00:00,True\n",
        "weather_dim.csv": "weather_sk,weather_id\n2,1.0\n",
        "location_dim.csv": 'location_sk,city\n7," a, ""b"""\n',
        "pollutants_fact.csv": "pollutants_sk,location_sk,weather_sk,date_sk,main_aqi,components_pm2_5\n9,7,2,4,2,10\n",
    }
    for name, payloads in (
        ("weather", [make_observation()]),
        ("pollution", [make_reading(), make_reading(START + HOUR)]),
    ):
        files[name] = json.dumps(
            {' a, "b"': [{"data": payload} for payload in payloads]}, indent=4
        )
    for name, text in files.items():
        (tmp_path / name).write_text(text)

    cli.main(
        [
            "migrate",
            str(tmp_path),
            f"{tmp_path}/weather",
            f"{tmp_path}/pollution",
            f"{tmp_path}/data",
        ],
        spark,
    )
    cli.main(
        [
            "job",
            "append_pollutants_fact",
            f"{tmp_path}/data",
            "--output",
            f"{tmp_path}/facts",
        ],
        spark,
    )
    keys = spark.read.parquet(f"{tmp_path}/facts").select(
        POLLUTANTS_FACT.key, *POLLUTANTS_FACT.foreign_keys
    )
    assert_same_rows(keys, [(9, 7, 2, 4), (10, 7, 2, 5)])


def test_csv_scan_allows_extra_measures_but_rejects_invalid_values(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(
        "main_dew_point,weather_fact_sk,visibility\n1.5,0,10000.0\n"
    )
    (tmp_path / "bad.csv").write_text("weather_fact_sk,visibility\n0,2.5\n")
    wide_df = scan_csv_if_exists(spark, f"{tmp_path}/wide.csv", WEATHER_FACT)
    assert_same_rows(wide_df, [(0, *[None] * 13, 10000, 1.5)])
    with pytest.raises(Exception, match="weather_fact.visibility cannot hold 2.5"):
        scan_csv_if_exists(spark, f"{tmp_path}/bad.csv", WEATHER_FACT).collect()


def test_cli_lists_all_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    listed_jobs = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in listed_jobs] == list(JOBS)
    assert all(description.endswith(".") for _, description in listed_jobs)


def assert_stages_gzip_csv(spark, lake, tmp_path):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    warehouse = CatalogWarehouse.new_in(spark, str(tmp_path))
    warehouse.load = raise_interrupted
    with pytest.raises(InterruptedError):
        lake.load(warehouse)
    [staged_file] = tmp_path.glob("staging/pollutants_fact/*/part-*")
    header, *records = gzip.decompress(staged_file.read_bytes()).decode().splitlines()
    assert header.split(",") == POLLUTANTS_FACT.schema.names
    assert len(records) == lake.store[POLLUTANTS_FACT].read().count() > 0


def test_lake_stages_compressed_csv(spark, odd_dir, tmp_path):
    assert_stages_gzip_csv(
        spark, Lake(spark, str(tmp_path), Inputs(spark, odd_dir)), tmp_path
    )


def test_incremental_lake_compresses_staging_store_and_warehouse_files(
    spark, odd_dir, tmp_path
):
    lake = IncrementalLake(spark, str(tmp_path))
    lake.store[POLLUTANTS_FACT].append(Inputs(spark, odd_dir).stored(POLLUTANTS_FACT))
    assert_stages_gzip_csv(spark, lake, tmp_path)
    lake.load(CatalogWarehouse.new_in(spark, str(tmp_path)))
    file_metadata = [
        pq.read_metadata(path)
        for path in tmp_path.glob("**/pollutants_fact/**/part-*.parquet")
    ]
    assert [
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    ] == ["ZSTD", "ZSTD"]
