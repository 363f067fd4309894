"""File formats for reading and writing tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, initcap
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BooleanType, StringType, StructType

from airstar.sources.filesystem import FileSystem

Reader = DataFrameReader | DataStreamReader

BATCH_BYTES = 16 * 1024**3
PARQUET_CODEC = "zstd"

# Higher compression levels are several times slower and produce only slightly smaller files.
_GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader that limits each micro-batch to ``batch_bytes``, or to a single file if it is larger."""
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes).option(
        "maxFileAge", "36500d"
    )


def stream_parquet(
    reader: DataStreamReader, spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table as a stream. Spark can only stream a single file through a glob pattern."""
    source_path = (
        f"{path[:-1]}[{path[-1]}]" if FileSystem(spark, path).is_file(path) else path
    )
    return reader.schema(schema).parquet(source_path).select(*schema.names)


class FileFormat(Protocol):
    def read(self, reader: Reader, path: str, schema: StructType) -> DataFrame: ...

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write to a path that does not exist yet."""


class Parquet:
    def read(self, reader: Reader, path: str, schema: StructType) -> DataFrame:
        return reader.schema(schema).parquet(path)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        df.write.partitionBy(*partition_by).parquet(path, compression=PARQUET_CODEC)


class Csv:
    """Warehouse-compatible CSV: header row, quotes escaped by doubling, ``True``/``False`` booleans, no trimming.

    An empty field is null and ``""`` is an empty string. Columns are read by position, and a malformed record fails
    the read. Strings may contain line breaks; files without string columns, such as fact tables, remain splittable.
    """

    DIALECT = {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "dateFormat": "yyyy-MM-dd",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    }

    def __init__(self, **write_options: str):
        self.write_options = write_options

    def read(self, reader: Reader, path: str, schema: StructType) -> DataFrame:
        has_string_cols = any(
            isinstance(field.dataType, StringType) for field in schema
        )
        # Spark reads an empty field as nullValue. With the default (an empty string), a quoted "" would be null too.
        options = {
            "mode": "FAILFAST",
            "nullValue": uuid.uuid4().hex,
            "multiLine": has_string_cols,
            "lineSep": "\n",
        }
        return reader.schema(schema).options(**self.DIALECT, **options).csv(path)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        boolean_cols = [
            field.name for field in df.schema if isinstance(field.dataType, BooleanType)
        ]
        formatted_df = df.withColumns(
            {name: initcap(col(name).cast("string")) for name in boolean_cols}
        )
        formatted_df.write.partitionBy(*partition_by).options(
            **self.DIALECT, **self.write_options
        ).csv(path)


class WholeFiles:
    """Text format that stores a table with a single string column as one file per row."""

    def __init__(self, **write_options: str):
        self.write_options = write_options

    def read(self, reader: Reader, path: str, schema: StructType) -> DataFrame:
        return reader.text(path, wholetext=True).toDF(*schema.names)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        df.write.partitionBy(*partition_by).options(
            maxRecordsPerFile=1, **self.write_options
        ).text(path)


PARQUET = Parquet()
CSV = Csv()
WHOLE_FILES = WholeFiles()
GZIP_FILES = WholeFiles(**_GZIP)

# Gzip is not splittable, so write large tables as many files to keep reads parallel.
GZIP_CSV = Csv(**_GZIP, maxRecordsPerFile="500000")
