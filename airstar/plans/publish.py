"""Load job: stage the star schema as CSV, validate it, and run a full or incremental warehouse load.

Also provides human-readable CSV exports.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from airstar.operators.joins import broadcast_if_small
from airstar.plans.lookups import with_attributes, with_location, with_sun_hours
from airstar.plans.transform import list_star
from airstar.runtime import map_concurrently, materialize, run_folder
from airstar.schemas import (
    DATE_DIM,
    DIMENSIONS,
    FACTS,
    WEATHER_DIM,
    WEATHER_FACT,
    StarTable,
)
from airstar.sources.formats import CSV, GZIP_CSV
from airstar.sources.inputs import Inputs
from airstar.sources.star_store import Star
from airstar.sources.tables import SnapshotTable
from airstar.sources.warehouse import CatalogWarehouse, Warehouse

KEPT = "kept"
ADDED = "added"
REPLACED = "replaced"
REMOVED = "removed"


class StagingError(RuntimeError):
    """Raised when a staged table is malformed or does not match its source."""


def write_csv_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV snapshot at ``path`` and read it back with the original schema."""
    snapshot = SnapshotTable(df.sparkSession, path, df.schema, CSV)
    snapshot.replace(df)
    return snapshot.read()


class Staging:
    """CSV staging directory for warehouse loads. Staging a table replaces its previous snapshot.

    As a context manager, it deletes the snapshots it wrote on success so they do not accumulate across runs, and keeps
    them on failure for debugging. Set ``gzip`` to compress the files.
    """

    def __init__(self, spark: SparkSession, path: str, gzip: bool = False):
        self.spark = spark
        self.path = path
        self.file_format = GZIP_CSV if gzip else CSV
        self._written: list[SnapshotTable] = []

    def stage(self, star: Star) -> Star:
        """Write the tables to the staging directory and read them back."""

        def stage_table(table: StarTable) -> DataFrame:
            snapshot = SnapshotTable(
                self.spark,
                f"{self.path}/{table.name}",
                star[table].schema,
                self.file_format,
            )
            snapshot.replace(star[table])
            self._written.append(snapshot)
            return snapshot.read()

        return map_concurrently(self.spark, star, stage_table)

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        while self._written and not exc_type:
            self._written.pop().withdraw()


def load_star(
    spark: SparkSession,
    star: Star,
    staged: Star,
    warehouse: Warehouse,
    append_tables: Collection[StarTable] = (),
    retained: Star | None = None,
) -> Star:
    """Load the staged copy of ``star``, dimensions first, and return the warehouse tables.

    Tables in ``append_tables`` are appended to. All others are truncated and reloaded with their staged rows plus any
    ``retained`` rows. No data is modified until all five staged tables are verified and all five target schemas are
    compatible. The loads do not run in a single transaction; if one fails, rerunning completes the job.
    """

    def load_table(table: StarTable) -> None:
        df = (
            retained[table].union(staged[table])
            if table in (retained or {})
            else staged[table]
        )
        if table not in append_tables or not df.isEmpty():
            warehouse.load(table.name, df, truncate=table not in append_tables)

    map_concurrently(
        spark,
        star,
        lambda table: _verify_staged_table(table, star[table], staged[table]),
    )
    for table, df in staged.items():
        warehouse.prepare(table.name, df.schema)
    for tables in (DIMENSIONS, FACTS):
        map_concurrently(spark, tables, load_table)
    return {
        table: warehouse.read(table.name).toDF(*df.columns)
        for table, df in star.items()
    }


def publish(star: Star, staging: Staging, warehouse: Warehouse) -> Star:
    """Run a full refresh, replacing every warehouse table with its contents in ``star``."""
    return load_star(staging.spark, star, staging.stage(star), warehouse)


def restore(spark: SparkSession, star: Star, warehouse: Warehouse) -> None:
    """Restore the warehouse tables directly from a backup, without staging."""

    def restore_table(table: StarTable) -> None:
        warehouse.prepare(table.name, star[table].schema)
        warehouse.load(table.name, star[table], truncate=True)

    map_concurrently(spark, star, restore_table)


@dataclass(frozen=True)
class TableDiff:
    """Pending changes to a warehouse table.

    ``due`` holds the rows to upsert, with a ``change`` column of added or replaced. If any existing rows must be
    deleted or replaced, ``survivors`` holds the unchanged rows to retain.
    """

    due: DataFrame
    survivors: DataFrame | None = None


def diff_table(
    table: StarTable, source_df: DataFrame, warehouse: Warehouse
) -> TableDiff:
    """Compute a row-level diff between the source and the warehouse table.

    A row is unchanged if its key occurs exactly once in the warehouse and all columns match.
    """
    warehouse.prepare(table.name, source_df.schema)
    attributes = source_df.columns[1:]
    # For a unique key, max() returns that row's values. Per-column maxima allow partial aggregation before the shuffle.
    max_values = struct(*[F.max(name).alias(name) for name in attributes]).alias(
        "_held"
    )
    target_df = (
        warehouse.read(table.name)
        .toDF(*source_df.columns)
        .groupBy(table.key)
        .agg(count("*").alias("_copies"), max_values)
    )
    change = (
        when(isnull("_is_stored"), REMOVED)
        .when(isnull("_copies"), ADDED)
        .when(
            (col("_copies") == 1) & col("_held").eqNullSafe(struct(*attributes)), KEPT
        )
        .otherwise(REPLACED)
    )
    joined_df = source_df.withColumn("_is_stored", lit(True)).join(
        target_df, table.key, "full"
    )
    changes_df = materialize(
        joined_df.select(*source_df.columns, change.alias("change")).filter(
            col("change") != KEPT
        )
    )
    upserts_df = changes_df.filter(col("change") != REMOVED)
    if changes_df.filter(col("change") != ADDED).isEmpty():
        return TableDiff(upserts_df)
    return TableDiff(
        upserts_df,
        source_df.join(
            broadcast_if_small(changes_df.select(table.key)), table.key, "left_anti"
        ),
    )


def apply_diffs(
    diffs: Mapping[StarTable, TableDiff], staging: Staging, warehouse: Warehouse
) -> Star:
    """Stage and load only the new and changed rows.

    A table is rewritten only if existing rows are deleted or replaced. Safe to rerun from the start.
    """
    upserts = {table: diff.due.drop("change") for table, diff in diffs.items()}
    retained = {
        table: diff.survivors
        for table, diff in diffs.items()
        if diff.survivors is not None
    }
    return load_star(
        staging.spark,
        upserts,
        staging.stage(upserts),
        warehouse,
        upserts.keys() - retained.keys(),
        retained,
    )


def load_incremental(star: Star, staging: Staging, warehouse: Warehouse) -> Star:
    """Incrementally load the warehouse without a row-level diff. Assumes this job is the only writer.

    The star tables are append-only with increasing keys, so each warehouse table's maximum key is a high-water mark.
    If the row counts up to that key differ, for example after a partial load, the table falls back to a full diff.
    """

    def compute_diff(table: StarTable) -> TableDiff:
        warehouse.prepare(table.name, star[table].schema)
        row_count, max_key = warehouse.extent(table.name)
        is_loaded = lit(False) if max_key is None else col(table.key) <= max_key
        if row_count != star[table].filter(is_loaded).count():
            return diff_table(table, star[table], warehouse)
        return TableDiff(
            star[table].filter(~is_loaded).withColumn("change", lit(ADDED))
        )

    return apply_diffs(
        map_concurrently(staging.spark, star, compute_diff), staging, warehouse
    )


def _verify_staged_table(
    table: StarTable, source_df: DataFrame, staged_df: DataFrame
) -> None:
    """Compare row counts and checksums. The checksum also makes Spark parse every field, which a count would not."""

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        return df.select(lit(sign).alias("sign"), xxhash64("*").alias("hash"))

    # Keys are unique, so a row's hash cancels out in the XOR only against its identical staged copy.
    deltas_df = (
        hash_rows(source_df, 1)
        .union(hash_rows(staged_df, -1))
        .agg(F.sum("sign"), bit_xor("hash"))
    )
    try:
        deltas = deltas_df.first()
    except (PySparkException, Py4JJavaError) as error:
        raise StagingError(
            f"The staged copy of {table.name} could not be read."
        ) from error
    if any(deltas):
        raise StagingError(f"The staged copy of {table.name} differs from its source.")


def publish_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored star schema to a new catalog database via CSV staging and return the warehouse rows."""
    run_dir = run_folder(spark, "publish_star")
    star = Inputs(spark, data_dir).stored_star()
    staging = Staging(spark, f"{run_dir}/staging", gzip=True)
    return list_star(publish(star, staging, CatalogWarehouse.new_in(spark, run_dir)))


def top_up_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync an earlier warehouse snapshot with the stored star schema, staging only new and changed rows.

    Returns the warehouse rows labeled with their change type.
    """
    inputs = Inputs(spark, data_dir)
    run_dir = run_folder(spark, "top_up_warehouse")
    star = inputs.stored_star()
    warehouse = CatalogWarehouse.new_in(spark, run_dir)
    restore(spark, {table: inputs.warehouse_rows(table) for table in star}, warehouse)
    diffs = map_concurrently(
        spark, star, lambda table: diff_table(table, star[table], warehouse)
    )
    loaded = apply_diffs(
        diffs, Staging(spark, f"{run_dir}/staging", gzip=True), warehouse
    )
    labeled = {
        table: df.join(diffs[table].due.select(table.key, "change"), table.key, "left")
        for table, df in loaded.items()
    }
    return list_star(labeled, "change").fillna(KEPT, "change")


def export_weather_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the stored weather facts with dimension attributes, export them as CSV, and read the export back."""
    star = Inputs(spark, data_dir).stored_star((*DIMENSIONS, WEATHER_FACT))
    facts_df = with_location(
        star[WEATHER_FACT], star, "city", "sys_country", spread_by=WEATHER_FACT.key
    )
    facts_df = with_attributes(facts_df, star, WEATHER_DIM, "weather_description")
    facts_df = with_attributes(
        facts_df, star, DATE_DIM, "date_time", "weekday", "is_weekend"
    )
    export_df = with_sun_hours(facts_df, star).select(
        "weather_fact_sk",
        "city",
        "sys_country",
        "weather_description",
        "date_time",
        "weekday",
        "is_weekend",
        "sunrise_hour",
        "sunset_hour",
        "main_temp",
        "main_humidity",
        "visibility",
    )
    return write_csv_snapshot(export_df, run_folder(spark, "export_weather_csv"))
