"""Merge duplicate dimension rows for the same city or weather condition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from airstar.operators.columns import union_by_name
from airstar.operators.joins import join_lookup
from airstar.plans.lookups import with_key, with_natural_keys
from airstar.plans.transform import to_listing_rows
from airstar.runtime import map_concurrently, materialize, run_folder
from airstar.schemas import FACTS, LOCATION_DIM, WEATHER_DIM, Dimension, StarTable
from airstar.sources.inputs import Inputs
from airstar.sources.star_store import Star
from airstar.sources.tables import SnapshotTable

MERGED_DIMENSIONS = (WEATHER_DIM, LOCATION_DIM)


def merge_members(spark: SparkSession, star: Star, path: str) -> Star:
    """Keep the row with the lowest key for each member, repoint the facts to it, and write the tables under ``path``.

    Null and dangling keys are preserved, and no fact is dropped. Facts are replaced before dimensions, so ``star`` may
    have been read from ``path``: an interruption leaves no new dangling keys, and a rerun completes the job.
    """

    def build_key_mapping(dimension: Dimension) -> DataFrame:
        df = star[dimension].select(
            col(dimension.key).alias("removed"), dimension.natural_key
        )
        duplicates = with_key(df, star, dimension).filter(
            col("removed") != col(dimension.key)
        )
        return materialize(
            duplicates.select("removed", dimension.key).toDF(dimension.key, "_survivor")
        )

    key_mappings = map_concurrently(spark, MERGED_DIMENSIONS, build_key_mapping)

    def write(table: StarTable) -> DataFrame:
        df = star[table]
        if table in MERGED_DIMENSIONS:
            df = df.join(key_mappings[table], table.key, "left_anti")
        else:
            for dimension, key_mapping in key_mappings.items():
                df = join_lookup(
                    df, key_mapping, [dimension.key], by=table.key, how="left"
                )
                df = df.withColumn(
                    dimension.key, coalesce("_survivor", dimension.key)
                ).drop("_survivor")
        snapshot = SnapshotTable(spark, f"{path}/{table.name}", star[table].schema)
        snapshot.replace(df)
        return snapshot.read()

    return map_concurrently(spark, FACTS, write) | map_concurrently(
        spark, MERGED_DIMENSIONS, write
    )


def merge_repeated_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the star schema with one row per city and condition, and return each row's resulting keys."""
    stored_star = Inputs(spark, data_dir).stored_star((*MERGED_DIMENSIONS, *FACTS))
    merged_star = merge_members(
        spark, stored_star, run_folder(spark, "merge_repeated_members")
    )

    def list_members(dimension: Dimension) -> DataFrame:
        aggs = [
            F.min(dimension.key).alias(dimension.key),
            count("*").alias("merged_rows"),
        ]
        counts = (
            stored_star[dimension]
            .groupBy(dimension.natural_key)
            .agg(*aggs)
            .drop(dimension.natural_key)
        )
        df = merged_star[dimension].join(counts, dimension.key)
        return to_listing_rows(
            dimension, df, dimension.key, dimension.natural_key, "merged_rows"
        )

    fact_listing = union_by_name(
        to_listing_rows(fact, merged_star[fact], "location_sk", "weather_sk")
        for fact in FACTS
    )
    listing = union_by_name(
        [
            *map(list_members, MERGED_DIMENSIONS),
            with_natural_keys(fact_listing, merged_star, MERGED_DIMENSIONS),
        ]
    )
    return listing.select(
        "table_name",
        "sk",
        "location_sk",
        "weather_sk",
        "city",
        "weather_id",
        "merged_rows",
    )
