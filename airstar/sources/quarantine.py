"""Quarantine for malformed input, stored unchanged so that jobs can continue without losing data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from airstar.operators.joins import anti_join_null_safe
from airstar.schemas import BIGINT, STRING, struct
from airstar.sources.tables import AppendTable

QUARANTINE_SCHEMA = struct(
    source_table=STRING, source_id=BIGINT, verdict=STRING, text=STRING
)


def to_quarantine_schema(
    df: DataFrame, source_table: str, id_col: str, verdict: Column | str, text_col: str
) -> DataFrame:
    """Project records to the quarantine schema: source table, source ID, validation result and raw text."""
    return df.select(lit(source_table), id_col, verdict, text_col).toDF(
        *QUARANTINE_SCHEMA.names
    )


class Quarantine:
    """Rejected records with their source and validation result. A stored hash avoids reading text to deduplicate."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(
            spark, path, struct(QUARANTINE_SCHEMA, text_hash=BIGINT)
        )

    def add(self, df: DataFrame, commit: int | None = None) -> None:
        """Append records idempotently. Detects replays by a stream's ``commit`` number if given, else by anti-join."""
        df = df.withColumn("text_hash", xxhash64("text"))
        if commit is None:
            df = anti_join_null_safe(
                df, self._table.read(), ["source_table", "source_id", "text_hash"]
            )
        self._table.append(df, commit)

    def read(self) -> DataFrame:
        return self._table.read().drop("text_hash")
