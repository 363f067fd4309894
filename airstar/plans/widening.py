"""Schema evolution: propagate new feed measures to the star schema and the warehouse as new fact columns."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    ltrim,
    map_entries,
    map_filter,
    map_from_entries,
    nullif,
    sort_array,
    struct,
    to_json,
    transform_values,
    when,
)

from airstar.functions.json_text import OBJECT
from airstar.operators.columns import columns_except, union_by_name
from airstar.plans.entries import FeedEntries
from airstar.plans.extract import extract, load_recorded_service
from airstar.plans.facts import append_to_star
from airstar.plans.lookups import with_natural_keys
from airstar.plans.normalize import flatten_pollution, flatten_weather
from airstar.plans.publish import Staging, publish
from airstar.plans.schema_drift import (
    encode_column_name,
    collect_measure_names,
    extract_measures,
)
from airstar.plans.transform import PRIMARY_MEASURES, to_listing_rows
from airstar.runtime import map_concurrently, materialize_as_table, run_folder
from airstar.schemas import (
    DIMENSIONS,
    FACTS,
    FEEDS,
    LOG_ORDER,
    LOG_SCHEMAS,
    MEASURE_PREFIXES,
    POLLUTANTS_FACT,
    POLLUTION,
    WEATHER,
    WEATHER_FACT,
    Fact,
)
from airstar.sources.inputs import Inputs
from airstar.sources.quarantine import Quarantine
from airstar.sources.raw_logs import RawLogs
from airstar.sources.star_store import Star, StarStore
from airstar.sources.warehouse import CatalogWarehouse

_LAYOUTS = {
    WEATHER: (flatten_weather, WEATHER_FACT),
    POLLUTION: (flatten_pollution, POLLUTANTS_FACT),
}

# The prefix marks the packed column as a measure; the unescaped percent sign prevents collisions with real measures.
_PACKED = {feed: f"{prefix}%packed" for feed, prefix in MEASURE_PREFIXES.items()}


def wide_entries(
    weather_log: DataFrame, pollution_log: DataFrame, order: Sequence[str] = LOG_ORDER
) -> FeedEntries:
    """Flatten both logs, adding a double column for each extra numeric measure found in any ``payload_json``."""
    logs = {WEATHER: weather_log, POLLUTION: pollution_log}

    def flatten_feed(feed: str) -> DataFrame:
        flatten, _ = _LAYOUTS[feed]
        entries_df = logs[feed].select(
            "city", *order, "payload", _extra_measures(feed).alias("further")
        )
        return _expand_extra_measures(materialize_as_table(flatten(entries_df)))

    return FeedEntries.from_flat(
        *map_concurrently(weather_log.sparkSession, FEEDS, flatten_feed).values(), order
    )


def pack_measures(feed: str, log: DataFrame) -> DataFrame:
    """Serialize the extra measures in ``payload_json`` into one JSON column, which is null if there are none.

    The serialization is canonical, so a fixed-schema stream can compare the measures and keep them in state.
    """
    without_negative_zero = transform_values(
        _extra_measures(feed), lambda _, amount: amount + 0.0
    )
    packed = to_json(map_from_entries(sort_array(map_entries(without_negative_zero))))
    return log.select(
        *LOG_SCHEMAS[feed].names, nullif(packed, lit("{}")).alias(_PACKED[feed])
    )


def unpack_measures(feed: str, df: DataFrame) -> DataFrame:
    """Expand the packed JSON column into one column per measure. Return ``df`` unchanged if the column is absent."""
    if _PACKED[feed] not in df.columns:
        return df
    extra_measures = from_json(_PACKED[feed], "map<string, double>")
    return _expand_extra_measures(
        df.withColumn("further", extra_measures).drop(_PACKED[feed])
    )


def _extra_measures(feed: str) -> Column:
    (_, fact), body = _LAYOUTS[feed], col("payload_json")
    measures = when(
        ltrim(body, lit(" \t\r\n")).startswith(OBJECT), extract_measures(feed, body)
    )
    return map_filter(measures, lambda name, _: ~name.isin(fact.schema.names))


def _expand_extra_measures(df: DataFrame) -> DataFrame:
    columns = {
        encode_column_name(name): col("further")[name]
        for name in collect_measure_names(df, "further")
    }
    return df.withColumns(columns).drop("further")


def list_measures(star: Star) -> DataFrame:
    """Return one row per fact and measure, covering the primary measure and any measures outside the base schema."""

    def unpivot(fact: Fact) -> DataFrame:
        names = [PRIMARY_MEASURES[fact], *columns_except(star[fact], fact.schema.names)]
        amounts = [
            struct(lit(unquote(name)).alias("measure_name"), col(name).alias("amount"))
            for name in names
        ]
        return to_listing_rows(
            fact, star[fact], *[dim.key for dim in DIMENSIONS], inline(array(*amounts))
        )

    listing_df = with_natural_keys(union_by_name(map(unpivot, FACTS)), star)
    return listing_df.select(
        "table_name", "sk", "measure_name", "city", "weather_id", "date_time", "amount"
    )


def widen_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the recorded polls, including new measures, to the stored star schema and publish it.

    Returns the published fact measures in long format.
    """
    inputs = Inputs(spark, data_dir)
    run_dir = run_folder(spark, "widen_star")
    logs = RawLogs(spark, f"{run_dir}/logs")
    store = StarStore(spark, f"{run_dir}/star", base=inputs.stored_path)
    extract(
        inputs.city_list(),
        *load_recorded_service(inputs),
        logs,
        Quarantine(spark, f"{run_dir}/quarantine"),
    )
    append_to_star(store, wide_entries(*map(logs.read, FEEDS)), FACTS)
    warehouse = CatalogWarehouse.new_in(spark, run_dir)
    return list_measures(
        publish(
            store.read(), Staging(spark, f"{run_dir}/staging", gzip=True), warehouse
        )
    )
