"""Warehouse load targets: a Spark catalog database, or any SQL database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructField, StructType

from airstar.sources.filesystem import FileSystem
from airstar.sources.formats import PARQUET_CODEC


class Warehouse(Protocol):
    def prepare(self, table: str, schema: StructType) -> None:
        """Ensure the table can accept rows with ``schema``, without modifying existing rows."""

    def load(self, table: str, df: DataFrame, *, truncate: bool) -> None:
        """Insert rows by column position. With ``truncate``, empty the table first but keep its definition."""

    def read(self, table: str) -> DataFrame: ...

    def extent(self, table: str) -> tuple[int, int | None]:
        """Return the table's row count and the maximum of its first column, computed in the warehouse."""


class CatalogWarehouse:
    """A database in the session's catalog. Creates the database, missing tables and new trailing columns as needed.

    Tables are created as external tables, so their data can be found again even without a persistent catalog.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark, self.database = spark, database
        location_sql = " LOCATION {location}" if location else ""
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER({name})" + location_sql,
            name=database,
            location=location,
        )

    @classmethod
    def new_in(cls, spark: SparkSession, folder: str) -> CatalogWarehouse:
        """Create a uniquely named database whose tables are stored under ``folder``."""
        return cls(spark, f"airstar_{uuid.uuid4().hex}", f"{folder}/warehouse")

    def prepare(self, table: str, schema: StructType) -> None:
        if not self.spark.catalog.tableExists(self._qualified(table)):
            table_path = (
                f"{self.spark.catalog.getDatabase(self.database).locationUri}/{table}"
            )
            FileSystem(self.spark, table_path).make_folder(table_path)
            options = {"parquet.compression": PARQUET_CODEC}
            self.spark.catalog.createTable(
                self._qualified(table), table_path, schema=schema, **options
            )
            return
        columns = self.read(table).columns
        if len(columns) < len(schema) and columns == schema.names[: len(columns)]:
            new_fields = StructType(
                [
                    StructField(field.name, field.dataType)
                    for field in schema[len(columns) :]
                ]
            )
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(?) ADD COLUMNS ({new_fields.toDDL()})",
                [self._qualified(table)],
            )
        else:
            _check_width(table, columns, schema)

    def load(self, table: str, df: DataFrame, *, truncate: bool) -> None:
        df.write.insertInto(self._qualified(table), overwrite=truncate)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def extent(self, table: str) -> tuple[int, int | None]:
        df = self.read(table)
        return tuple(df.agg(count("*"), F.max(df[0])).first())

    def _qualified(self, table: str) -> str:
        return f"{self.database}.{table}"


class JdbcWarehouse:
    """Reads and writes existing SQL tables from the executors, using up to ``connections`` connections per table."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        namespace: str | None = None,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.namespace = namespace
        self.properties = dict(properties or {})
        self.connections = connections

    def prepare(self, table: str, schema: StructType) -> None:
        _check_width(table, self._columns(table), schema)

    def load(self, table: str, df: DataFrame, *, truncate: bool) -> None:
        writer = df.toDF(*self._columns(table)).write.options(
            truncate=True, numPartitions=self.connections
        )
        writer.jdbc(
            self.url,
            self._qualified(table),
            "overwrite" if truncate else "append",
            self.properties,
        )

    def read(self, table: str) -> DataFrame:
        """Read the table in parallel, range-partitioned on its first column, which must be an integer."""
        lower, upper = self._ask(table, "MIN({key}) AS lowest, MAX({key}) AS highest")
        partitioning = {
            "lowerBound": int(lower or 0),
            "upperBound": int(upper or 0),
            "numPartitions": self.connections,
        }
        return self._scan(
            self._qualified(table), column=self._columns(table)[0], **partitioning
        )

    def extent(self, table: str) -> tuple[int, int | None]:
        row_count, max_key = self._ask(
            table, "COUNT(*) AS row_count, MAX({key}) AS highest"
        )
        return int(row_count), None if max_key is None else int(max_key)

    def _ask(self, table: str, aggregates: str) -> Row:
        """Push ``aggregates`` down to the database. ``{key}`` is a placeholder for the table's first column."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        select_list = aggregates.format(
            key=dialect.quoteIdentifier(self._columns(table)[0])
        )
        return self._scan(
            f"(SELECT {select_list} FROM {self._qualified(table)}) answer"
        ).first()

    def _columns(self, table: str) -> list[str]:
        return self._scan(self._qualified(table)).columns

    def _scan(self, source: str, **partitioning: object) -> DataFrame:
        reader = self.spark.read.option("preferTimestampNTZ", True)
        return reader.jdbc(self.url, source, properties=self.properties, **partitioning)

    def _qualified(self, table: str) -> str:
        return f"{self.namespace}.{table}" if self.namespace else table


def _check_width(table: str, columns: list[str], schema: StructType) -> None:
    if len(columns) != len(schema):
        raise ValueError(
            f"The warehouse's {table} has {len(columns)} columns, but the load has {len(schema)}."
        )
