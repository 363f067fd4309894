"""Integrity checks for a stored star schema, and the location history it does not track."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from airstar.analytics.series import deduplicate_entries, observations
from airstar.functions.times import epoch_to_timestamp
from airstar.operators.columns import columns_except, union_by_name
from airstar.operators.dedup import first_by_key
from airstar.operators.joins import join_null_safe
from airstar.operators.ordered import collapse_runs
from airstar.schemas import (
    DIMENSIONS,
    FACTS,
    LOCATION_DIM,
    WEATHER,
    Dimension,
    Fact,
    StarTable,
)
from airstar.sources.inputs import Inputs
from airstar.sources.star_store import Star

_LOCATION_ATTRIBUTES = ("coord_lon", "coord_lat", "timezone")


def audit(star: Star) -> DataFrame:
    """Return the failing row count for every check, including those that pass. Each fact table is scanned once."""
    reports = [_audit_dimension(star, dimension) for dimension in DIMENSIONS]
    return union_by_name(reports + [_audit_fact(star, fact) for fact in FACTS])


def _audit_dimension(star: Star, dimension: Dimension) -> DataFrame:
    key_counts_df = star[dimension].groupBy(dimension.natural_key).count()
    return _report(
        dimension,
        key_counts_df,
        {(dimension.natural_key, "repeated"): col("count") - 1},
    )


def _audit_fact(star: Star, fact: Fact) -> DataFrame:
    """Count duplicates and null or dangling foreign keys. Pre-aggregates by foreign key value to avoid join skew."""
    row_counts_df = star[fact].groupBy(*columns_except(star[fact], [fact.key])).count()
    fk_counts_df = (
        row_counts_df.unpivot("count", list(fact.foreign_keys), "foreign_key", "value")
        .groupBy("foreign_key", "value")
        .agg(F.sum("count").alias("uses"), F.sum(col("count") - 1).alias("repeats"))
    )
    dim_keys_df = union_by_name(
        star[dimension]
        .select(lit(key), dimension.key, lit(True))
        .toDF("foreign_key", "value", "found")
        for key, dimension in fact.foreign_keys.items()
    )
    # Restrict totals to a single foreign key so each fact row is counted exactly once.
    is_date_key = col("foreign_key") == "date_sk"
    failure_counts = {(fact.key, "repeated"): when(is_date_key, col("repeats"))}
    for key in fact.foreign_keys:
        reference_count = when(col("foreign_key") == key, col("uses"))
        failure_counts[key, "null_key"] = when(isnull("value"), reference_count)
        failure_counts[key, "dangling_key"] = when(
            isnotnull("value") & isnull("found"), reference_count
        )
    joined_df = fk_counts_df.join(
        dim_keys_df, ["foreign_key", "value"], "left"
    ).withColumn("count", when(is_date_key, col("uses")))
    return _report(fact, joined_df, failure_counts)


def _report(
    table: StarTable,
    counts_df: DataFrame,
    failure_counts: dict[tuple[str, str], Column],
) -> DataFrame:
    """Sum pre-aggregated counts into failing and total row counts for each (column, problem) check."""
    checks = [
        struct(
            lit(column).alias("column_name"),
            lit(problem).alias("problem"),
            coalesce(F.sum(failure_count), lit(0)).alias("bad_rows"),
            coalesce(F.sum("count"), lit(0)).alias("total_rows"),
        )
        for (column, problem), failure_count in failure_counts.items()
    ]
    totals_df = counts_df.agg(array(*checks).alias("checks"))
    return totals_df.select(lit(table.name).alias("table_name"), inline("checks"))


def location_versions(weather_log: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each city's coordinates and UTC offset, flagging those that match the dimension."""
    observations_df = observations(weather_log).withColumnsRenamed(
        {"lon": "coord_lon", "lat": "coord_lat"}
    )
    entries_df = deduplicate_entries(
        observations_df.dropna(subset=["dt", *_LOCATION_ATTRIBUTES]),
        "city",
        "dt",
        *_LOCATION_ATTRIBUTES,
    )
    stored_df = location_dim.select(
        "city", "location_sk", struct(*_LOCATION_ATTRIBUTES).alias("stored")
    )
    versions_df = collapse_runs(
        entries_df, ["city"], ["dt", "entry_id"], _LOCATION_ATTRIBUTES
    )
    return join_null_safe(
        versions_df,
        first_by_key(stored_df, ["city"], ["location_sk"]),
        ["city"],
        "left",
    ).select(
        "city",
        col("run_no").alias("version_no"),
        *_LOCATION_ATTRIBUTES,
        epoch_to_timestamp("run_start").alias("valid_from"),
        epoch_to_timestamp("next_start").alias("valid_to"),
        col("run_rows").alias("entries"),
        (col("stored") == struct(*_LOCATION_ATTRIBUTES)).alias("matches_stored"),
    )


def audit_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and dangling foreign keys, duplicate natural keys and duplicate facts in the stored star schema."""
    return audit(Inputs(spark, data_dir).stored_star())


def location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of coordinate and UTC offset changes that the insert-only location dimension ignores."""
    inputs = Inputs(spark, data_dir)
    return location_versions(inputs.log(WEATHER), inputs.stored(LOCATION_DIM))
