"""Load star schemas that other sites deliver as CSV files. A batch is one delivery, and its keys are batch-scoped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    when,
)

from airstar.operators.columns import union_by_name
from airstar.operators.dedup import first_by_key
from airstar.operators.joins import broadcast_if_small, join_null_safe
from airstar.plans.normalize import measure_columns
from airstar.runtime import run_concurrently, materialize, run_folder
from airstar.schemas import (
    BIGINT,
    DATE_DIM,
    DOUBLE,
    LOCATION_DIM,
    POLLUTANTS_FACT,
    POLLUTION,
    STAR_TABLES,
    WEATHER_FACT,
    Dimension,
    StarTable,
    struct,
)
from airstar.sources.inputs import Inputs
from airstar.sources.quarantine import Quarantine, to_quarantine_schema
from airstar.sources.staged_csv import records_by_name, records_by_position
from airstar.sources.tables import COMMIT, AppendTable
from airstar.sources.warehouse import CatalogWarehouse, Warehouse


def _files_for(files_df: DataFrame, table: StarTable) -> DataFrame:
    return files_df.filter(col("target_table") == table.name)


def _records_for(files_df: DataFrame, table: StarTable) -> DataFrame:
    return records_by_position(_files_for(files_df, table), table.schema)


def _to_quarantine_rows(files_df: DataFrame, reason: str) -> DataFrame:
    return to_quarantine_schema(
        files_df, "staged_files", "file_id", lit(reason), "file_text"
    )


def reload_from_files(
    files_df: DataFrame, table: StarTable, warehouse: Warehouse, quarantine: Quarantine
) -> None:
    """Truncate and reload a warehouse table from its valid files, tagging each record with its ``file_id``.

    Fields are mapped by position. A file with any invalid record is skipped entirely and quarantined.
    """
    records_df = materialize(
        _records_for(files_df, table).select("file_id", *table.schema.names, "is_valid")
    )
    bad_files_df = broadcast_if_small(
        records_df.filter("NOT is_valid").select("file_id").distinct()
    )
    valid_df = join_null_safe(records_df, bad_files_df, ["file_id"], "left_anti").drop(
        "is_valid"
    )
    rejected_df = _to_quarantine_rows(
        _files_for(files_df, table).join(bad_files_df, "file_id", "left_semi"),
        "invalid_record",
    )
    warehouse.prepare(table.name, valid_df.schema)
    reload_task = partial(warehouse.load, table.name, valid_df, truncate=True)
    run_concurrently(
        files_df.sparkSession, [reload_task, partial(quarantine.add, rejected_df)]
    )


class StarBatchStore:
    """Stores delivered batches atomically across the five star schema tables, tagging rows with batch and file ids.

    A load appends to the five tables and then records its batches in a ledger. Readers see each batch only as of its
    latest ledger entry, so that entry both commits the batch and supersedes its earlier rows. No file is rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        lineage = struct(batch_id=BIGINT, file_id=BIGINT)
        self._tables = {
            table: AppendTable(
                spark, f"{path}/{table.name}", struct(lineage, table.schema)
            )
            for table in STAR_TABLES
        }
        self._ledger = AppendTable(spark, f"{path}/ledger", struct(batch_id=BIGINT))

    def read(self, table: StarTable) -> DataFrame:
        return self._current(self._tables[table].history()).drop(COMMIT)

    def load(self, files_df: DataFrame, quarantine: Quarantine) -> DataFrame:
        """Load batches with one file per table and no invalid records, quarantine the rest, and report on each file."""
        validation_df = materialize(_validate_files(files_df))
        accepted_df = broadcast_if_small(_valid_batch_ids(validation_df))
        accepted_files_df = join_null_safe(
            files_df, accepted_df, ["batch_id"], "left_semi"
        )
        rejected_df = _to_quarantine_rows(
            join_null_safe(files_df, accepted_df, ["batch_id"], "left_anti"),
            "rejected_batch",
        )

        commit = max(
            target.next_commit() for target in (*self._tables.values(), self._ledger)
        )
        append_tasks = [
            partial(target.append, _records_for(accepted_files_df, table), commit)
            for table, target in self._tables.items()
        ]
        run_concurrently(
            self.spark, [*append_tasks, partial(quarantine.add, rejected_df)]
        )
        self._ledger.append(accepted_df, commit)
        return self._report(validation_df, accepted_df)

    def _current(self, df: DataFrame) -> DataFrame:
        latest_commits_df = (
            self._ledger.history().groupBy("batch_id").agg(F.max(COMMIT).alias(COMMIT))
        )
        return join_null_safe(df, latest_commits_df, ["batch_id", COMMIT], "left_semi")

    def _report(self, validation_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
        lineage_df = union_by_name(
            table.history().select("batch_id", "file_id", COMMIT)
            for table in self._tables.values()
        )
        counts_df = self._current(
            lineage_df.groupBy("batch_id", "file_id", COMMIT).count()
        ).select("file_id", "count")
        return (
            join_null_safe(
                validation_df,
                accepted_df.withColumn("accepted", lit(True)),
                ["batch_id"],
                "left",
            )
            .join(counts_df, "file_id", "left")
            .select(
                *validation_df.columns,
                isnotnull("accepted").alias("batch_loaded"),
                coalesce(when(col("accepted"), col("count")), lit(0)).alias(
                    "loaded_rows"
                ),
            )
        )


def _validate_files(files_df: DataFrame) -> DataFrame:
    """Return each file with its ``record_count`` and its number of ``bad_records``."""
    id_cols = ["file_id", "batch_id", "target_table"]
    validity_dfs = [
        _records_for(files_df, table).select(*id_cols, "is_valid")
        for table in STAR_TABLES
    ]
    # Union in one row per file with a null is_valid, so that files without records are still reported.
    return (
        union_by_name([*validity_dfs, files_df.select(*id_cols)])
        .groupBy(*id_cols)
        .agg(
            count("is_valid").alias("record_count"),
            count_if(~col("is_valid")).alias("bad_records"),
        )
    )


def _valid_batch_ids(validation_df: DataFrame) -> DataFrame:
    files_per_table = [
        count_if(col("target_table") == table.name) for table in STAR_TABLES
    ]
    is_complete = (least(*files_per_table) == 1) & (count("*") == len(STAR_TABLES))
    batches_df = validation_df.groupBy("batch_id").agg(
        (is_complete & (F.sum("bad_records") == 0)).alias("acceptable")
    )
    return batches_df.filter("acceptable").select("batch_id")


def consolidate_readings(files_df: DataFrame) -> DataFrame:
    """Return the distinct readings across all batches, resolving each batch's surrogate keys to city and hour."""

    def build_key_lookup(dimension: Dimension) -> DataFrame:
        keys = ["batch_id", dimension.key]
        order = ["file_id", "line_no"]
        records_df = (
            _records_for(files_df, dimension)
            .filter("is_aligned")
            .select(*keys, dimension.natural_key, *order)
        )
        return first_by_key(records_df, keys, order).drop(*order).dropna()

    facts_df = _records_for(files_df, POLLUTANTS_FACT).filter("is_aligned")
    measures = measure_columns(facts_df, POLLUTION)
    readings_df = facts_df.groupBy(
        "batch_id", "location_sk", "date_sk", *measures
    ).count()
    for dimension in (LOCATION_DIM, DATE_DIM):
        readings_df = join_null_safe(
            readings_df, build_key_lookup(dimension), ["batch_id", dimension.key]
        )
    return readings_df.groupBy("city", "date_time", *measures).agg(
        F.sum("count").alias("fact_rows"), F.min("batch_id").alias("first_batch_id")
    )


def bulk_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a warehouse's pollutant fact table from the staged files, by column position, and read it back."""
    run_dir = run_folder(spark, "bulk_load_csv")
    warehouse = CatalogWarehouse.new_in(spark, run_dir)
    quarantine = Quarantine(spark, f"{run_dir}/quarantine")
    reload_from_files(
        Inputs(spark, data_dir).staged_files(), POLLUTANTS_FACT, warehouse, quarantine
    )
    return warehouse.read(POLLUTANTS_FACT.name)


def load_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staged batch atomically and return a per-file load report."""
    run_dir = run_folder(spark, "load_staged_batches")
    store = StarBatchStore(spark, f"{run_dir}/warehouse")
    return store.load(
        Inputs(spark, data_dir).staged_files(),
        Quarantine(spark, f"{run_dir}/quarantine"),
    )


def union_stored_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all staged weather facts by header name into one typed table, including the optional dew point column."""
    files_df = _files_for(Inputs(spark, data_dir).staged_files(), WEATHER_FACT).select(
        "file_id", "file_text"
    )
    return records_by_name(files_df, struct(WEATHER_FACT.schema, main_dew_point=DOUBLE))


def consolidate_staged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the independently keyed staged batches into distinct readings, each with its source record count."""
    return consolidate_readings(Inputs(spark, data_dir).staged_files())
