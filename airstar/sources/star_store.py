"""Star schema storage: five append-only tables in one directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from airstar.schemas import FACTS, STAR_TABLES, StarTable
from airstar.sources.formats import PARQUET, FileFormat
from airstar.sources.tables import AppendTable

Star = Mapping[StarTable, DataFrame]


class StarStore:
    """Stores the star schema tables. Missing tables read as empty.

    Parquet fact tables support schema evolution when a feed adds measures. ``base`` maps each table to the path of
    read-only historical Parquet files that the store extends.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base: Callable[[StarTable], str] | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.path = path
        self.base = base
        self.file_format = file_format
        self._opened: dict[StarTable, AppendTable] = {}

    def __getitem__(self, table: StarTable) -> AppendTable:
        if table not in self._opened:
            self._opened[table] = AppendTable(
                self.spark,
                f"{self.path}/{table.name}",
                table.schema,
                base=self.base(table) if self.base else None,
                widening=table in FACTS and self.file_format is PARQUET,
                file_format=self.file_format,
            )
        return self._opened[table]

    def read(self, tables: tuple[StarTable, ...] = STAR_TABLES) -> Star:
        """Return a snapshot of each table. Facts are pinned first so foreign keys resolve during concurrent writes."""
        snapshots = {
            table: self[table].read()
            for table in sorted(tables, key=lambda table: table not in FACTS)
        }
        return {table: snapshots[table] for table in tables}
