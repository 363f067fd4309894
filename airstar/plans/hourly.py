"""The end-to-end ETL pipeline, intended to be scheduled hourly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstar.plans.entries import FeedEntries
from airstar.plans.extract import extract, load_recorded_service
from airstar.plans.facts import AppendMode, append_to_star
from airstar.plans.publish import Staging, publish
from airstar.plans.transform import list_star
from airstar.plans.widening import wide_entries
from airstar.runtime import run_folder
from airstar.schemas import FACTS, FEEDS
from airstar.sources.filesystem import FileSystem
from airstar.sources.inputs import Inputs, write_data_folder
from airstar.sources.quarantine import Quarantine
from airstar.sources.raw_logs import RawLogs
from airstar.sources.service import Feeds, Geocoder
from airstar.sources.star_store import Star, StarStore
from airstar.sources.warehouse import CatalogWarehouse, Warehouse


class Lake:
    """The hourly pipeline's tables, stored under one shared folder, and its three ETL stages.

    Each run scans the full logs and fully reloads the warehouse; ``IncrementalLake`` does neither.
    With ``base``, the raw logs and star schema extend those of a read-only data folder. A base can only be set on a
    new lake, which persists its path. ``widen`` enables schema evolution: new feed measures become new fact columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base: Inputs | None = None,
        mode: AppendMode = AppendMode.NEW_ONLY,
        widen: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.mode = mode
        self.widen = widen
        self.base = base = _pin_base(spark, path, base)
        self.logs = RawLogs(spark, f"{path}/logs", base=base and base.log_path)
        self.store = StarStore(spark, f"{path}/star", base=base and base.stored_path)
        self.quarantine = Quarantine(spark, f"{path}/quarantine")

    def extract(
        self, city_list: DataFrame, geocoder: Geocoder, feeds: Feeds
    ) -> DataFrame:
        return extract(city_list, geocoder, feeds, self.logs, self.quarantine)

    def transform(self) -> None:
        build_entries = wide_entries if self.widen else FeedEntries.from_logs
        append_to_star(
            self.store, build_entries(*map(self.logs.read, FEEDS)), FACTS, self.mode
        )

    def load(self, warehouse: Warehouse) -> Star:
        with Staging(self.spark, f"{self.path}/staging", gzip=True) as staging:
            return publish(self.store.read(), staging, warehouse)

    def run(
        self,
        city_list: DataFrame,
        geocoder: Geocoder,
        feeds: Feeds,
        warehouse: Warehouse,
    ) -> Star:
        """Run the stages in order and return the warehouse's tables.

        A failed stage raises, so downstream stages do not start. Every stage is safe to retry, so rerun the pipeline
        to recover from any failure.
        """
        self.extract(city_list, geocoder, feeds)
        self.transform()
        return self.load(warehouse)

    def compact_into(self, data_dir: str) -> None:
        """Compact the base and all the runs' small commits into a new data folder, for use as a new lake's base.

        This lake is not modified and must not run during compaction. After a failure, rerun to write the rest.
        """
        tables = {f"stored_{table.name}": df for table, df in self.store.read().items()}
        tables |= {f"{feed}_log": self.logs.read(feed) for feed in FEEDS}
        sorted_tables = {name: df.sort(df.columns[0]) for name, df in tables.items()}
        write_data_folder(self.spark, data_dir, sorted_tables)


def _pin_base(spark: SparkSession, path: str, base: Inputs | None) -> Inputs | None:
    """Persist, restore or validate a lake's base. Its keys continue from the base's, so the base must never change."""
    lake_fs = FileSystem(spark, path)
    marker_path = f"{path}/base.txt"
    pinned_path = lake_fs.read_note(marker_path)
    if base is None:
        return Inputs(spark, pinned_path) if pinned_path else None
    base_fs = FileSystem(spark, base.data_dir)
    if not base_fs.exists(base.data_dir):
        raise FileNotFoundError(f"There is no data folder {base.data_dir}.")
    requested_path = base_fs.qualified(base.data_dir)
    if pinned_path is None and not any(
        lake_fs.exists(f"{path}/{subdir}") for subdir in ("logs", "star")
    ):
        lake_fs.write_note(marker_path, requested_path)
    elif pinned_path != requested_path:
        raise ValueError(
            f"The lake {path} was started from {pinned_path or 'nothing'}, not from {requested_path}."
        )
    return base


def hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded polls, merge the logs into the stored star schema, publish it, and list warehouse rows."""
    inputs = Inputs(spark, data_dir)
    run_dir = run_folder(spark, "hourly_run")
    lake = Lake(spark, run_dir, base=inputs)
    return list_star(
        lake.run(
            inputs.city_list(),
            *load_recorded_service(inputs),
            CatalogWarehouse.new_in(spark, run_dir),
        )
    )
