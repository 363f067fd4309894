"""Input tables in a data directory, each stored as ``NAME.parquet``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airstar import schemas
from airstar.operators.columns import move_keys_to_front
from airstar.runtime import map_concurrently
from airstar.schemas import Fact, StarTable
from airstar.sources.filesystem import FileSystem
from airstar.sources.formats import PARQUET

_SMALL_BYTES_PER_CORE = 4 * 1024 * 1024


class Inputs:
    """Read-only access to the tables in ``data_dir``, using their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def log_path(self, feed: str) -> str:
        return self.path(f"{feed}_log")

    def stored_path(self, table: StarTable) -> str:
        return self.path(f"stored_{table.name}")

    def city_list(self) -> DataFrame:
        """Read the list of cities to poll."""
        return PARQUET.read(self.spark.read, self.path("city_list"), schemas.CITY_LIST)

    def log(self, feed: str) -> DataFrame:
        """Read a feed's raw log: one row per entry, with its decoded payload."""
        return PARQUET.read(
            self.spark.read, self.log_path(feed), schemas.LOG_SCHEMAS[feed]
        )

    def logs(self) -> tuple[DataFrame, DataFrame]:
        """Read the weather and pollution logs."""
        return self.log(schemas.WEATHER), self.log(schemas.POLLUTION)

    def stored(self, table: StarTable) -> DataFrame:
        """Read a star schema table from previous runs. Fact tables keep extra measures after the declared columns."""
        if table in schemas.FACTS:
            return self._at_least(self.stored_path(table), table.schema)
        return PARQUET.read(self.spark.read, self.stored_path(table), table.schema)

    def stored_star(
        self, tables: tuple[StarTable, ...] = schemas.STAR_TABLES
    ) -> dict[StarTable, DataFrame]:
        return {table: self.stored(table) for table in tables}

    def geocode_responses(self) -> DataFrame:
        """Read the recorded geocoder responses."""
        return PARQUET.read(
            self.spark.read, self.path("geocode_responses"), schemas.GEOCODE_RESPONSES
        )

    def feed_responses(self) -> DataFrame:
        """Read the recorded responses from both feeds."""
        return self._texts("feed_responses", schemas.FEED_RESPONSES)

    def log_files(self) -> DataFrame:
        """Read the JSON log files keyed by city, one row per file."""
        return self._texts("log_files", schemas.LOG_FILES)

    def staged_files(self) -> DataFrame:
        """Read the staged CSV files, one row per file."""
        return PARQUET.read(
            self.spark.read, self.path("staged_files"), schemas.STAGED_FILES
        )

    def flat_files(self) -> DataFrame:
        """Read the CSV part files of a star schema and the JSON part files of its logs, one row per file."""
        return self._texts("flat_files", schemas.FLAT_FILES)

    def warehouse_rows(self, table: StarTable) -> DataFrame:
        """Read the rows previously loaded into a warehouse table."""
        schema = schemas.struct(table.schema, table_name=schemas.STRING)
        df = PARQUET.read(self.spark.read, self.path("warehouse_rows"), schema)
        return df.filter(df.table_name == table.name).drop("table_name")

    def shifted(self, fact: Fact) -> DataFrame:
        """Read legacy facts from runs that renumbered dimension keys, with the ``run_at`` that appended each row."""
        schema = schemas.struct(fact.schema, run_at=schemas.TIMESTAMP)
        return self._at_least(self.path(f"shifted_{fact.name}"), schema)

    def _at_least(self, path: str, required_schema: StructType) -> DataFrame:
        """Read all columns, required ones first. Raises if a required column is missing or has the wrong type."""
        df = self.spark.read.parquet(path)
        actual_fields = {field.simpleString() for field in df.schema}
        if missing := [
            field.simpleString()
            for field in required_schema
            if field.simpleString() not in actual_fields
        ]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}.")
        return move_keys_to_front(df, required_schema.names)

    def _texts(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, repartitioning it if too small to split: highly compressed text is still slow to parse."""
        path = self.path(name)
        df = PARQUET.read(self.spark.read, path, schema)
        cores = self.spark.sparkContext.defaultParallelism
        if (
            len(df.inputFiles()) < cores
            and FileSystem(self.spark, path).size(path) < cores * _SMALL_BYTES_PER_CORE
        ):
            return df.repartition(cores, schema.names[0])
        return df


def write_data_folder(
    spark: SparkSession, data_dir: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write each table atomically to ``data_dir``, skipping tables that already exist."""
    inputs = Inputs(spark, data_dir)
    fs = FileSystem(spark, data_dir)

    def write_if_missing(name: str) -> None:
        if not fs.exists(inputs.path(name)):
            staging_path = fs.draft(data_dir)
            PARQUET.write(tables[name], staging_path)
            fs.publish(staging_path, inputs.path(name))

    map_concurrently(spark, tables, write_if_missing)
