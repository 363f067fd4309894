"""Prepare the log entries that populate the star schema.

The star schema is defined by a many-to-many join of observations and readings on city, which is quadratic in the length
of history. Each table uses only a projection of that join, so it is never computed. The join has just two effects: a
city must appear in both logs, and each reading is paired with every weather condition ever observed in its city.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    first,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
)

from airstar.functions.times import floor_to_hour
from airstar.operators.dedup import distinct_rows, first_by_key
from airstar.operators.joins import broadcast_if_small, join_null_safe
from airstar.operators.ordered import assign_keys_single_partition
from airstar.plans.normalize import (
    OBSERVATION_TIMES,
    READING_TIME,
    flatten_pollution,
    flatten_weather,
)
from airstar.runtime import materialize
from airstar.schemas import LOCATION_DIM, LOG_ORDER, WEATHER_DIM

# When hours are ranked, all reading times come first, then all observation times, sunrises and sunsets.
TIME_ROLES = (READING_TIME, *OBSERVATION_TIMES)


@dataclass
class FeedEntries:
    """Flattened observations and readings, plus the ``sightings`` of the cities present in both feeds.

    ``sightings`` holds the first observation per city and weather condition, as returned by ``rank_city_conditions``.
    Only entries for those cities are used. The ``order`` columns, present in all three DataFrames, define "first".
    """

    observations: DataFrame
    readings: DataFrame
    sightings: DataFrame
    order: Sequence[str] = LOG_ORDER

    @classmethod
    def from_logs(
        cls,
        weather_df: DataFrame,
        pollution_df: DataFrame,
        order: Sequence[str] = LOG_ORDER,
    ) -> FeedEntries:
        return cls.from_flat(
            flatten_weather(weather_df), flatten_pollution(pollution_df), order
        )

    @classmethod
    def from_flat(
        cls,
        observations_df: DataFrame,
        readings_df: DataFrame,
        order: Sequence[str] = LOG_ORDER,
    ) -> FeedEntries:
        counts_df = readings_df.groupBy("city").agg(count("*").alias("city_readings"))
        conditions_df = materialize(
            rank_city_conditions(
                first_city_conditions(observations_df, order).join(counts_df, "city"),
                order,
            )
        )
        return cls(observations_df, readings_df, conditions_df, order)

    @property
    def cities(self) -> DataFrame:
        """The first observation of each city in ``sightings``."""
        return self.sightings.filter("condition_no = 1")

    @cached_property
    def hours(self) -> DataFrame:
        """Each distinct ``hour_start``, with its ``hour_rank`` in first-seen order and its first ``role``."""
        cities_df = broadcast_if_small(self.cities.select("city"))
        readings_df = of_cities(self.readings, cities_df)
        observations_df = of_cities(self.observations, cities_df)
        unpivoted_df = self._stack(readings_df, [READING_TIME]).union(
            self._stack(observations_df, OBSERVATION_TIMES)
        )
        order = ["role", *self.order]
        # Deduplicate the hours in parallel. A century has under a million, so a single task can then rank them.
        hours_df = distinct_rows(unpivoted_df, order).repartition(1)
        return materialize(
            assign_keys_single_partition(hours_df, "hour_rank", order).select(
                "hour_rank", "hour_start", "role"
            )
        )

    def _stack(self, rows: DataFrame, time_cols: Sequence[str]) -> DataFrame:
        hour_structs = [
            struct(
                floor_to_hour(time_col).alias("hour_start"),
                lit(TIME_ROLES.index(time_col)).alias("role"),
            )
            for time_col in time_cols
        ]
        return rows.select(inline(array(*hour_structs)), *self.order).filter(
            isnotnull("hour_start")
        )


def first_city_conditions(
    observations_df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the location and condition attributes of the first observation per city and condition."""
    *leading_cols, last_col = order
    attributes = [*LOCATION_DIM.attributes, *WEATHER_DIM.attributes]
    # Attributes rarely change, so this hash aggregation leaves few rows for the sort aggregation that follows.
    candidates_df = observations_df.groupBy(*attributes, *leading_cols).agg(
        F.min(last_col).alias(last_col)
    )
    return first_by_key(candidates_df, ["city", "weather_id"], order)


def rank_city_conditions(conditions_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``condition_no``, ranking a city's few conditions from 1, and ``city_order``, its first row's sort key."""
    city_window = Window.partitionBy("city").orderBy(*order)
    return conditions_df.withColumns(
        {
            "condition_no": row_number().over(city_window),
            "city_order": first(struct(*order)).over(city_window),
        }
    )


def of_cities(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the rows whose city is in ``cities``."""
    return join_null_safe(rows, cities, ["city"], "left_semi")
