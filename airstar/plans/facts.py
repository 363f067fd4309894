"""Build and load the two fact tables.

``weather_fact`` has one row per distinct observation. ``pollutants_fact`` has one row per distinct reading and per
condition ever seen in the reading's city, so its ``weather_sk`` is not the weather at the time of the reading. In both,
rows are deduplicated after their timestamps are floored to the hour.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_list,
    collect_set,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from airstar.functions.times import floor_to_hour, timestamp_to_epoch
from airstar.operators.columns import (
    columns_except,
    move_keys_to_front,
    with_missing_columns,
)
from airstar.operators.dedup import distinct_rows
from airstar.operators.joins import (
    MAX_GROUP_ROWS,
    broadcast_if_small,
    join_null_safe,
    anti_join_null_safe,
    build_pushdown_filter,
)
from airstar.operators.ordered import assign_surrogate_keys, explode_with_keys
from airstar.plans.dimensions import build_dimension, upsert_dimension
from airstar.plans.entries import TIME_ROLES, FeedEntries, of_cities
from airstar.plans.lookups import (
    with_attributes,
    with_date_key,
    with_key,
    with_observation_keys,
)
from airstar.plans.normalize import OBSERVATION_TIMES, READING_TIME, measure_columns
from airstar.runtime import run_concurrently, map_concurrently, materialize, run_folder
from airstar.schemas import (
    DATE_DIM,
    DIMENSIONS,
    LOCATION_DIM,
    POLLUTANTS_FACT,
    POLLUTION,
    WEATHER,
    WEATHER_DIM,
    WEATHER_FACT,
    Fact,
)
from airstar.sources.inputs import Inputs
from airstar.sources.star_store import Star, StarStore


class AppendMode(StrEnum):
    NEW_ONLY = "new_only"
    REAPPEND = "reappend"


def observations_by_hour(observations: DataFrame, order: Sequence[str]) -> DataFrame:
    """Select the weather fact's natural keys and measures, with timestamps floored to the hour."""
    hour_columns = [
        floor_to_hour(time_column).alias(time_column)
        for time_column in OBSERVATION_TIMES
    ]
    measures = [*measure_columns(observations, WEATHER), "visibility"]
    return observations.select(*hour_columns, "city", "weather_id", *measures, *order)


def readings_by_hour(readings: DataFrame, order: Sequence[str]) -> DataFrame:
    """Select the pollutant fact's natural keys and measures for readings with a timestamp, floored to the hour."""
    hourly = readings.filter(isnotnull(READING_TIME)).withColumn(
        READING_TIME, floor_to_hour(READING_TIME)
    )
    return hourly.select(*measure_columns(readings, POLLUTION), "city", *order)


def build_weather_rows(
    observations: DataFrame, cities: DataFrame, star: Star, stored: DataFrame | None
) -> DataFrame:
    """Resolve surrogate keys for the given cities' distinct observations, excluding rows already in ``stored``."""
    locations = of_cities(star[LOCATION_DIM].select(LOCATION_DIM.key, "city"), cities)
    keyed = with_observation_keys(
        observations, {**star, LOCATION_DIM: broadcast_if_small(materialize(locations))}
    )
    hour, *sun_hours = OBSERVATION_TIMES
    facts = keyed.filter(isnotnull("location_sk")).drop(
        "city", "weather_id", *sun_hours
    )
    if stored is None:
        return facts.drop(hour)
    facts, stored = _align_measure_columns(
        facts, stored.drop(WEATHER_FACT.key), WEATHER
    )
    possible_duplicates, new_facts = _split_by_stored_hours(facts, hour, stored, star)
    return new_facts.unionByName(
        anti_join_null_safe(possible_duplicates, stored, stored.columns)
    )


def build_pollutant_rows(
    readings: DataFrame,
    sightings: DataFrame,
    star: Star,
    stored: DataFrame | None,
    city_columns: Sequence[str] = (),
) -> DataFrame:
    """Add surrogate keys and ``city_columns`` to the distinct readings of the cities in ``sightings``.

    ``weather_sk`` is still an array of all the city's condition keys. A key is set to null if that reading and
    condition pair is already in ``stored``, and readings with no remaining keys are dropped.
    """
    condition_keys = sort_array(collect_list(struct("condition_no", "weather_sk")))[
        "weather_sk"
    ]
    keyed = with_key(with_key(sightings, star, WEATHER_DIM), star, LOCATION_DIM)
    cities = keyed.groupBy("city", "location_sk", *city_columns).agg(
        condition_keys.alias("weather_sk")
    )
    dated_readings = with_date_key(readings, star, READING_TIME, how="inner")
    facts = join_null_safe(
        dated_readings, broadcast_if_small(materialize(cities)), ["city"]
    ).drop("city")
    if stored is None:
        return facts.drop(READING_TIME)

    possible_duplicates, new_facts = _split_by_stored_hours(
        facts, READING_TIME, stored, star
    )
    possible_duplicates, stored = _align_measure_columns(
        possible_duplicates, stored.drop(POLLUTANTS_FACT.key), POLLUTION
    )
    join_keys = columns_except(stored, ["weather_sk"])
    stored_conditions = stored.groupBy(*join_keys).agg(
        collect_set("weather_sk").alias("held")
    )
    masked_keys = transform(
        "weather_sk", lambda key: when(~array_contains("held", key), key)
    )
    return with_missing_columns(new_facts, possible_duplicates.schema).unionByName(
        join_null_safe(possible_duplicates, stored_conditions, join_keys, "left")
        .filter(isnull("held") | (size(array_except("weather_sk", "held")) > 0))
        .withColumn(
            "weather_sk", when(isnull("held"), col("weather_sk")).otherwise(masked_keys)
        )
        .drop("held")
    )


def _split_by_stored_hours(
    df: DataFrame, hour: str, stored: DataFrame, star: Star
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates, whose ``hour`` may have ``stored`` facts, and new rows. Drops ``hour``.

    Unlike the date key, the hour is available at scan time, so each row is shuffled in only one of the two branches.
    """
    dates = with_attributes(
        stored.select(DATE_DIM.key).distinct(), star, DATE_DIM, "date_time"
    )
    is_stored = build_pushdown_filter(
        dates.select(timestamp_to_epoch("date_time").alias(hour)), hour
    ).eqNullSafe(True)
    return df.filter(is_stored).drop(hour), df.filter(~is_stored).drop(hour)


def _align_measure_columns(
    df: DataFrame, stored: DataFrame, feed: str
) -> tuple[DataFrame, DataFrame]:
    """Align the two schemas by adding the measure columns missing from either side as nulls."""
    stored = with_missing_columns(stored, df.select(*measure_columns(df, feed)).schema)
    return with_missing_columns(df, stored.schema), stored


def new_weather_facts(
    entries: FeedEntries, star: Star, stored: DataFrame | None = None, start: int = 0
) -> DataFrame:
    """Build the weather facts not already in ``stored``, assigning keys from ``start`` in first-seen order."""
    observations = distinct_rows(
        observations_by_hour(entries.observations, entries.order), entries.order
    )
    facts = build_weather_rows(observations, entries.cities, star, stored)
    return _order_fact_columns(
        assign_surrogate_keys(facts, WEATHER_FACT.key, entries.order, start),
        WEATHER_FACT,
    )


def new_pollutant_facts(
    entries: FeedEntries, star: Star, stored: DataFrame | None = None, start: int = 0
) -> DataFrame:
    """Build the pollutant facts not already in ``stored``, assigning keys from ``start``.

    They are ordered by hour, city, condition and reading, each as first seen in the entries rather than by any stored
    key. Readings are exploded into one row per condition only in the final step.
    """
    group = ["hour_rank", "city_order"]
    hour_ranks = broadcast_if_small(
        entries.hours.select("hour_rank", col("hour_start").alias(READING_TIME))
    )
    readings = readings_by_hour(entries.readings, entries.order)
    ranked = distinct_rows(readings, entries.order).join(hour_ranks, READING_TIME)
    keyed = build_pollutant_rows(
        ranked,
        entries.sightings,
        star,
        stored,
        city_columns=["city_order", "city_readings"],
    )
    is_skewed = _is_skewed_city(readings.join(hour_ranks, READING_TIME), entries.cities)
    facts = explode_with_keys(
        keyed,
        POLLUTANTS_FACT.key,
        "weather_sk",
        group=group,
        order=entries.order,
        crowded=is_skewed,
        start=start,
    )
    return _order_fact_columns(facts.drop("city_readings"), POLLUTANTS_FACT)


def _is_skewed_city(readings: DataFrame, cities: DataFrame) -> Column:
    """Flag cities that may have too many readings in an hour for one task. Only high-volume cities are counted."""
    is_high_volume = col("city_readings") > MAX_GROUP_ROWS
    high_volume_cities = cities.filter(is_high_volume).select("city")
    if high_volume_cities.isEmpty():
        return lit(False)
    group_sizes = (
        of_cities(readings, broadcast_if_small(high_volume_cities))
        .groupBy("city", "hour_rank")
        .count()
    )
    return is_high_volume & build_pushdown_filter(
        group_sizes.filter(col("count") > MAX_GROUP_ROWS), "hour_rank"
    )


FACT_BUILDERS = {WEATHER_FACT: new_weather_facts, POLLUTANTS_FACT: new_pollutant_facts}


def _order_fact_columns(facts: DataFrame, fact: Fact) -> DataFrame:
    return move_keys_to_front(facts, [fact.key, *fact.foreign_keys])


def append_facts(
    store: StarStore,
    facts: Sequence[Fact],
    entries: FeedEntries,
    mode: AppendMode = AppendMode.NEW_ONLY,
) -> None:
    """Append the entries' facts, continuing the stored key sequence. The dimensions must be upserted first.

    By default, facts that are already stored are skipped, so the call is idempotent. ``AppendMode.REAPPEND``
    appends them again, for consumers that expect every run to deliver all logged history.
    """
    star = store.read(DIMENSIONS)
    tables = map_concurrently(store.spark, facts, store.__getitem__)
    facts_to_deduplicate = [
        fact
        for fact in facts
        if mode is AppendMode.NEW_ONLY and not tables[fact].is_unwritten()
    ]
    start_keys, candidate_filter = run_concurrently(
        store.spark,
        [
            lambda: map_concurrently(
                store.spark, facts, lambda fact: tables[fact].next_value(fact.key)
            ),
            lambda: (
                duplicate_candidate_filter(entries, star)
                if facts_to_deduplicate
                else None
            ),
        ],
    )

    def append_fact(fact: Fact) -> None:
        stored = (
            tables[fact].read().filter(candidate_filter)
            if fact in facts_to_deduplicate
            else None
        )
        tables[fact].append(
            FACT_BUILDERS[fact](entries, star, stored, start_keys[fact])
        )

    map_concurrently(store.spark, facts, append_fact)


def duplicate_candidate_filter(entries: FeedEntries, star: Star) -> Column:
    """Match stored facts that the entries could duplicate. Date keys increase each run, so older files are pruned."""
    fact_hours = entries.hours.filter(col("role") <= TIME_ROLES.index("dt"))
    return build_pushdown_filter(
        with_date_key(fact_hours, star, "hour_start"), "date_sk"
    ) | isnull("date_sk")


def append_to_star(
    store: StarStore,
    entries: FeedEntries,
    facts: Sequence[Fact],
    mode: AppendMode = AppendMode.NEW_ONLY,
) -> None:
    """Upsert the dimensions and then append ``facts``, so no fact is visible before the dimension rows it references.

    Each table is updated atomically. Rerunning after a failure at any point produces the same star schema tables.
    """
    run_concurrently(
        store.spark,
        [
            partial(upsert_dimension, store, dimension, entries)
            for dimension in DIMENSIONS
        ],
    )
    append_facts(store, facts, entries, mode)


def build_weather_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather fact from scratch: distinct observations with condition, location and three date keys."""
    return _build_fact(spark, data_dir, WEATHER_FACT)


def build_pollutants_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pollutant fact from scratch: one row per distinct reading and condition observed in its city."""
    return _build_fact(spark, data_dir, POLLUTANTS_FACT)


def append_weather_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new logged observations to the stored weather fact and return the table."""
    return _load_fact(spark, data_dir, WEATHER_FACT, AppendMode.NEW_ONLY)


def append_pollutants_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new reading and condition pairs to the stored pollutant fact and return the table."""
    return _load_fact(spark, data_dir, POLLUTANTS_FACT, AppendMode.NEW_ONLY)


def reappend_weather_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every logged observation to the weather fact, even if already stored, and return the table."""
    return _load_fact(spark, data_dir, WEATHER_FACT, AppendMode.REAPPEND)


def _build_fact(spark: SparkSession, data_dir: str, fact: Fact) -> DataFrame:
    entries = FeedEntries.from_logs(*Inputs(spark, data_dir).logs())
    dimensions = run_concurrently(
        spark,
        [partial(build_dimension, dimension, entries) for dimension in DIMENSIONS],
    )
    return FACT_BUILDERS[fact](entries, dict(zip(DIMENSIONS, dimensions, strict=True)))


def _load_fact(
    spark: SparkSession, data_dir: str, fact: Fact, mode: AppendMode
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    store = StarStore(
        spark, run_folder(spark, f"append_{fact.name}"), base=inputs.stored_path
    )
    append_to_star(store, FeedEntries.from_logs(*inputs.logs()), [fact], mode)
    return store[fact].read()
