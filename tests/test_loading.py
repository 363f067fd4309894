"""Tests for publishing the star schema and loading file batches. The corrupt files are synthetic."""

import uuid
from pathlib import Path

import pytest

from airstar.plans.deliveries import StarBatchStore, reload_from_files
from airstar.plans.publish import (
    Staging,
    StagingError,
    diff_table,
    load_star,
    publish,
    restore,
    apply_diffs,
    load_incremental,
)
from airstar.schemas import (
    DATE_DIM,
    LOCATION_DIM,
    POLLUTANTS_FACT,
    STAGED_FILES,
    STAR_TABLES,
    WEATHER_DIM,
    WEATHER_FACT,
)
from airstar.sources.formats import CSV
from airstar.sources.inputs import Inputs
from airstar.sources.quarantine import Quarantine
from airstar.sources.tables import SnapshotTable
from airstar.sources.warehouse import CatalogWarehouse, JdbcWarehouse
from tests.compare import assert_same_rows, read_folder_contents, normalized_rows
from tests.rows import make_df


@pytest.fixture
def star(spark, odd_dir):
    return Inputs(spark, odd_dir).stored_star()


@pytest.fixture
def earlier_star(star):
    return {table: df.filter(f"{table.key} < 5") for table, df in star.items()}


@pytest.fixture
def warehouse(spark, tmp_path):
    return CatalogWarehouse.new_in(spark, str(tmp_path))


@pytest.fixture
def staging(spark, tmp_path):
    return Staging(spark, f"{tmp_path}/staging")


@pytest.fixture
def url(spark, tmp_path):
    """Return the JDBC URL of an empty Derby database. Derby ships with Spark and runs embedded, without a server."""
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def assert_warehouse_matches(warehouse, star):
    for table, df in star.items():
        assert normalized_rows(warehouse.read(table.name)) == normalized_rows(df)


def staged_keys(staging, table):
    snapshot = SnapshotTable(
        staging.spark, f"{staging.path}/{table.name}", table.schema, CSV
    )
    return normalized_rows(snapshot.read().select(table.key))


def test_publish_overwrites_tables_and_cleans_up_own_staging_files(
    spark, star, earlier_star, warehouse, staging
):
    with pytest.raises(InterruptedError), staging:
        staging.stage(star)
        raise InterruptedError
    failed_run_files = read_folder_contents(staging.path)
    for source_star in (star, earlier_star, earlier_star):
        with Staging(spark, staging.path) as run_staging:
            publish(source_star, run_staging, warehouse)
        assert_warehouse_matches(warehouse, source_star)
    assert failed_run_files and read_folder_contents(staging.path) == failed_run_files


def test_warehouse_is_unchanged_when_staging_or_target_validation_fails(
    spark, star, earlier_star, warehouse, staging, tmp_path
):
    publish(earlier_star, staging, warehouse)
    staged = staging.stage(star)
    [staged_file] = staged[POLLUTANTS_FACT].inputFiles()
    text = Path(staged_file.removeprefix("file://")).read_text()
    cases = {
        "be read": text.replace(",0.1\n", ",n/a\n", 1),
        "differs": text.replace(",0.1\n", ",0.2\n", 1),
    }
    for error_pattern, corrupt_text in cases.items():
        (tmp_path / error_pattern).write_text(corrupt_text)
        corrupt_star = {
            **staged,
            POLLUTANTS_FACT: CSV.read(
                spark.read, f"{tmp_path}/{error_pattern}", POLLUTANTS_FACT.schema
            ),
        }
        with pytest.raises(StagingError, match=error_pattern):
            load_star(spark, star, corrupt_star, warehouse)
    with pytest.raises(ValueError, match="15 columns"):
        publish(
            {**star, WEATHER_FACT: star[WEATHER_FACT].drop("visibility")},
            staging,
            warehouse,
        )
    assert_warehouse_matches(warehouse, earlier_star)


def test_incremental_load_stages_only_new_or_missing_rows(
    star, earlier_star, warehouse, staging
):
    star_with_gap = {
        **earlier_star,
        WEATHER_FACT: earlier_star[WEATHER_FACT].filter("weather_fact_sk != 2"),
    }
    load_incremental(star_with_gap, staging, warehouse)
    load_incremental(star, staging, warehouse)
    assert_warehouse_matches(warehouse, star)
    for table, df in star.items():
        assert staged_keys(staging, table) == normalized_rows(
            df.subtract(star_with_gap[table]).select(table.key)
        )


def test_warehouse_reconciliation_recovers_from_failure_and_is_idempotent(
    spark, odd_dir, star, warehouse, staging, tmp_path, monkeypatch
):
    def reconcile():
        apply_diffs(
            {table: diff_table(table, df, warehouse) for table, df in star.items()},
            staging,
            warehouse,
        )

    def load_only_dimensions(table, rows, truncate):
        if table.endswith("fact"):
            raise InterruptedError
        CatalogWarehouse.load(warehouse, table, rows, truncate=truncate)

    restore(
        spark,
        {table: Inputs(spark, odd_dir).warehouse_rows(table) for table in star},
        warehouse,
    )
    initial_date_dim_files = read_folder_contents(
        tmp_path / "warehouse" / DATE_DIM.name
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "load", load_only_dimensions)
        reconcile()
    reconcile()
    assert_warehouse_matches(warehouse, star)
    reconciled_files = read_folder_contents(tmp_path / "warehouse")
    assert initial_date_dim_files.items() < reconciled_files.items()
    reconcile()
    assert read_folder_contents(tmp_path / "warehouse") == reconciled_files and not any(
        staged_keys(staging, table) for table in star
    )


def test_star_round_trips_through_jdbc_warehouse(
    spark, star, earlier_star, url, staging, monkeypatch
):
    for table, df in star.items():
        df.limit(1).write.jdbc(url, table.name)
    warehouse = JdbcWarehouse(spark, url, connections=3)
    publish(earlier_star, staging, warehouse)
    load_incremental(star, staging, warehouse)
    assert_warehouse_matches(warehouse, star)
    assert warehouse.read(WEATHER_FACT.name).rdd.getNumPartitions() == 3
    monkeypatch.delattr(JdbcWarehouse, "read")
    assert warehouse.extent(WEATHER_FACT.name) == (1500, 2998)


def test_jdbc_load_maps_columns_by_position_and_preserves_target_schema(spark, url):
    existing_df = make_df(spark, "sk bigint, label string", [(1, "old")])
    existing_df.write.option("createTableColumnTypes", "sk SMALLINT").jdbc(
        url, "star.places"
    )

    warehouse = JdbcWarehouse(spark, url, "star")
    df = make_df(spark, "a bigint, b string", [(2, ' "x", y'), (3, None)])
    warehouse.prepare("places", df.schema)
    warehouse.load("places", df, truncate=True)
    warehouse.load("places", df.filter("a = 3"), truncate=False)
    assert_same_rows(warehouse.read("places"), [(2, ' "x", y'), (3, None), (3, None)])
    assert warehouse.read("places").dtypes == [("sk", "int"), ("label", "string")]
    with pytest.raises(ValueError, match="2 columns"):
        warehouse.prepare("places", LOCATION_DIM.schema)


def test_reload_from_files_skips_and_quarantines_invalid_file(
    spark, warehouse, tmp_path
):
    texts = [
        "any header\r\n1,800.0,Clear,,01d\r\n",
        "h\n2,801,a,b,c\n3,2.5,a,b,c",
        "h\n4,,,,",
    ]
    files = make_df(
        spark,
        STAGED_FILES,
        [(n, 0, WEATHER_DIM.name, text) for n, text in enumerate(texts)],
    )
    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")
    reload_from_files(files, WEATHER_DIM, warehouse, quarantine)
    reload_from_files(files.filter("file_id < 2"), WEATHER_DIM, warehouse, quarantine)
    assert_same_rows(
        warehouse.read(WEATHER_DIM.name), [(0, 1, 800, "Clear", None, "01d")]
    )
    assert_same_rows(
        quarantine.read(), [("staged_files", 1, "invalid_record", texts[1])]
    )


def test_batch_load_is_atomic_and_redelivery_overwrites_batch(spark, tmp_path):
    def make_batches(*deliveries):
        files = [
            (
                10 * batch_id + n,
                batch_id,
                table.name,
                f"header\n{key}" + "," * len(table.attributes),
            )
            for batch_id, key in deliveries
            for n, table in enumerate(STAR_TABLES)
        ]
        return make_df(spark, STAGED_FILES, files)

    def assert_loaded(*deliveries):
        for table in STAR_TABLES:
            assert_same_rows(
                store.read(table).select("batch_id", table.key), deliveries
            )

    class FailingQuarantine:
        def add(self, texts):
            raise InterruptedError

    store = StarBatchStore(spark, f"{tmp_path}/stars")
    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")
    store.load(make_batches((1, 100), (2, 200), (3, 300)), quarantine)
    with pytest.raises(InterruptedError):
        store.load(make_batches((1, 101), (4, 400)), FailingQuarantine())
    report = store.load(make_batches((2, 201), (3, "n/a")), quarantine)

    assert_loaded((1, 100), (2, 201), (3, 300))
    outcomes = report.select("batch_id", "bad_records", "batch_loaded", "loaded_rows")
    assert_same_rows(outcomes, [(2, 0, True, 1), (3, 1, False, 0)] * 5)
    assert_same_rows(
        quarantine.read().select("source_id", "text"),
        make_batches((3, "n/a")).select("file_id", "file_text"),
    )
