"""Incremental refresh of the star schema from streams, without shuffling or rewriting its history.

A micro-batch cannot be processed in isolation. A city is loaded only once it appears in both feeds, at which point all
its earlier entries are backfilled; and a weather condition that is new to a city applies to all the city's earlier
readings. The new pollutant facts of a batch are therefore

    (new readings x all conditions of their city)  +  (earlier readings x conditions new to their city)

No earlier batch can have written either part, so facts appended by the stream are never scanned for duplicates. The
state tables are sorted by a hash bucket of the city, and a batch reads only the buckets of the cities that it affects.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from airstar.functions.times import epoch_to_timestamp, timestamp_to_epoch
from airstar.operators.columns import columns_except, create_empty_df, union_by_name
from airstar.operators.joins import broadcast_if_small, build_pushdown_filter
from airstar.operators.ordered import assign_surrogate_keys, explode_with_keys
from airstar.plans.dimensions import upsert_dimension
from airstar.plans.entries import (
    FeedEntries,
    first_city_conditions,
    of_cities,
    rank_city_conditions,
)
from airstar.plans.extract import load_recorded_service
from airstar.plans.facts import (
    duplicate_candidate_filter,
    observations_by_hour,
    build_pollutant_rows,
    readings_by_hour,
    build_weather_rows,
)
from airstar.plans.hourly import Lake
from airstar.plans.normalize import READING_TIME, flatten_pollution, flatten_weather
from airstar.plans.publish import Staging, restore, load_incremental
from airstar.plans.transform import list_star
from airstar.plans.widening import pack_measures, unpack_measures
from airstar.runtime import run_concurrently, materialize, run_folder
from airstar.schemas import (
    DIMENSIONS,
    FACTS,
    FEEDS,
    LOG_ORDER,
    LOG_SCHEMAS,
    POLLUTION,
    WEATHER,
    WEATHER_FACT,
    Fact,
)
from airstar.sources.filesystem import FileSystem
from airstar.sources.formats import BATCH_BYTES
from airstar.sources.inputs import Inputs
from airstar.sources.raw_logs import LANDED_LOG_SCHEMAS
from airstar.sources.service import RecordedFeeds
from airstar.sources.star_store import Star, StarStore
from airstar.sources.tables import COMMIT, AppendTable
from airstar.sources.warehouse import CatalogWarehouse, Warehouse
from airstar.streaming.backfill import (
    backfill_logs,
    batch_count,
    range_predicates,
    quantile_boundaries,
)
from airstar.streaming.memory import DeduplicationStore
from airstar.streaming.runner import StreamJob

CITY_BUCKETS = 1024
BUCKET = "city_bucket"


def _build_state_rows(observations: DataFrame, readings: DataFrame) -> list[DataFrame]:
    """Build each state table's rows: observations, readings, first-seen city conditions, and pollution feed cities."""
    state_dfs = [
        observations_by_hour(observations, LOG_ORDER),
        readings_by_hour(readings, LOG_ORDER),
        first_city_conditions(observations, LOG_ORDER),
        readings.select("city"),
    ]
    return [
        df.withColumn(BUCKET, pmod(xxhash64("city"), lit(CITY_BUCKETS)))
        for df in state_dfs
    ]


def _city_filter(cities: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters state rows to ``cities``. Predicate pushdown lets the scan skip other buckets."""
    bucket_filter = build_pushdown_filter(cities, BUCKET)
    city_names = broadcast_if_small(cities.select("city"))
    return lambda df: of_cities(df.filter(bucket_filter), city_names)


def _read_city_history(
    state_store: DeduplicationStore, conditions: DataFrame, batch_id: int
) -> DataFrame:
    """Return the state rows from earlier batches for the cities in ``conditions``."""
    history = state_store.before(batch_id)
    if batch_id == 0 or conditions.isEmpty():
        return history.drop(BUCKET).limit(0)
    return materialize(_city_filter(conditions)(history).drop(BUCKET))


class StarRefresh:
    """A star schema maintained incrementally by a single stream, together with the state tables this requires.

    With ``base``, it extends the star schema stored in that data directory. ``widen`` enables schema evolution: extra
    measures in the logs' ``payload_json`` become fact columns. The setting applies from the next batch and is
    persisted, so it stays enabled regardless of the value passed later.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base: Inputs | None = None,
        widen: bool = False,
    ):
        def open_table(name: str, template: DataFrame) -> AppendTable:
            return AppendTable(
                spark, f"{path}/memory/{name}", template.schema, sort_by=[BUCKET]
            )

        def open_dedup_store(
            name: str, template: DataFrame, time_col: str
        ) -> DeduplicationStore:
            return DeduplicationStore(
                open_table(name, template),
                columns_except(template, LOG_ORDER),
                time_col,
                LOG_ORDER,
            )

        fs = FileSystem(spark, path)
        marker_path = f"{path}/widening.txt"
        if widen and not fs.exists(marker_path):
            fs.write_note(
                marker_path,
                "The facts gain a column for each measure that a feed newly sends.",
            )
        self.spark = spark
        self.widen = fs.exists(marker_path)
        self.store = StarStore(spark, f"{path}/star", base=base and base.stored_path)
        empty_dfs = [
            self._flatten(feed, create_empty_df(spark, LANDED_LOG_SCHEMAS[feed]))
            for feed in FEEDS
        ]
        observations, readings, conditions, polled_cities = _build_state_rows(
            *empty_dfs
        )
        self._observations = open_dedup_store("observations", observations, "dt")
        self._readings = open_dedup_store("readings", readings, READING_TIME)
        self._sightings = DeduplicationStore(
            open_table("sightings", conditions),
            ["city", "weather_id"],
            narrow_by=BUCKET,
        )
        self._polled = DeduplicationStore(
            open_table("polled_cities", polled_cities), ["city"], narrow_by=BUCKET
        )
        self._memories = (
            self._observations,
            self._readings,
            self._sightings,
            self._polled,
        )

    def job(self, weather_log: DataFrame, pollution_log: DataFrame) -> StreamJob:
        flat_logs = {
            WEATHER: self._flatten(WEATHER, weather_log),
            POLLUTION: self._flatten(POLLUTION, pollution_log),
        }

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                self.fold(
                    *[
                        batch_df.filter(col("feed") == feed).select(
                            flat_logs[feed].columns
                        )
                        for feed in FEEDS
                    ],
                    batch_id,
                )
            finally:
                batch_df.unpersist()

        return StreamJob(
            union_by_name(
                flat_logs[feed].withColumn("feed", lit(feed)) for feed in FEEDS
            ),
            write_batch,
        )

    def fold(self, observations: DataFrame, readings: DataFrame, batch_id: int) -> None:
        """Process one batch of flattened entries: update the state tables, upsert dimensions, then append facts."""
        self._remember(observations, readings, batch_id)
        conditions = self._conditions(batch_id)
        new_conditions = conditions.filter("is_new")
        earlier_readings, backfill_observations = run_concurrently(
            self.spark,
            [
                partial(_read_city_history, self._readings, new_conditions, batch_id),
                partial(
                    _read_city_history,
                    self._observations,
                    conditions.filter("is_newly_polled"),
                    batch_id,
                ),
            ],
        )
        new_readings = self._readings.brought_by(batch_id).drop(BUCKET)
        entries = FeedEntries(
            observations=self._observations.brought_by(batch_id)
            .drop(BUCKET)
            .union(backfill_observations),
            readings=new_readings.union(earlier_readings),
            sightings=conditions,
        )
        run_concurrently(
            self.spark,
            [partial(upsert_dimension, self.store, dim, entries) for dim in DIMENSIONS],
        )
        self._append_facts(
            entries,
            [(new_readings, conditions), (earlier_readings, new_conditions)],
            batch_id,
        )

    def _flatten(self, feed: str, log: DataFrame) -> DataFrame:
        entries = (
            pack_measures(feed, log)
            if self.widen
            else log.select(*LOG_SCHEMAS[feed].names)
        )
        return (
            flatten_weather(entries) if feed == WEATHER else flatten_pollution(entries)
        )

    def _remember(
        self, observations: DataFrame, readings: DataFrame, batch_id: int
    ) -> None:
        state_updates = zip(
            self._memories, _build_state_rows(observations, readings), strict=True
        )
        run_concurrently(
            self.spark,
            [partial(store.add, df, batch_id) for store, df in state_updates],
        )

    def _conditions(self, batch_id: int) -> DataFrame:
        """Return the conditions of the batch's cities seen in both feeds. All count as new for a newly polled city."""
        batch_cities = union_by_name(
            store.brought_by(batch_id).select("city", BUCKET)
            for store in self._memories
        )
        filter_cities = _city_filter(materialize(batch_cities.distinct()))
        is_new = col(COMMIT) == batch_id
        polled_cities = filter_cities(self._polled.table.history()).select(
            "city", is_new.alias("is_newly_polled")
        )
        conditions = rank_city_conditions(
            filter_cities(self._sightings.table.history()).join(polled_cities, "city"),
            LOG_ORDER,
        )
        return materialize(
            conditions.withColumn("is_new", is_new | col("is_newly_polled"))
        )

    def _append_facts(
        self,
        entries: FeedEntries,
        join_inputs: list[tuple[DataFrame, DataFrame]],
        batch_id: int,
    ) -> None:
        """Append the batch's facts. ``join_inputs`` holds the (readings, conditions) pairs for the pollutant facts."""
        dimensions = self.store.read(DIMENSIONS)

        def append_fact(fact: Fact) -> None:
            table = self.store[fact]
            if table.is_replay(batch_id):
                return
            next_key = table.next_value(fact.key)
            base_facts = (
                table.read(before=0).filter(
                    duplicate_candidate_filter(entries, dimensions)
                )
                if table.base
                else None
            )
            if fact is WEATHER_FACT:
                fact_df = build_weather_rows(
                    unpack_measures(WEATHER, entries.observations),
                    entries.cities,
                    dimensions,
                    base_facts,
                )
                table.append(
                    assign_surrogate_keys(fact_df, fact.key, LOG_ORDER, next_key),
                    batch_id,
                )
            else:
                fact_df = union_by_name(
                    build_pollutant_rows(
                        unpack_measures(POLLUTION, readings),
                        conditions,
                        dimensions,
                        base_facts,
                    )
                    for readings, conditions in join_inputs
                )
                table.append(
                    explode_with_keys(
                        fact_df, fact.key, "weather_sk", group=LOG_ORDER, start=next_key
                    ),
                    batch_id,
                )

        run_concurrently(self.spark, [partial(append_fact, fact) for fact in FACTS])


class IncrementalLake(Lake):
    """A data lake whose runs process only newly landed entries and load only new rows into the warehouse.

    Its star schema is separate from that of a plain ``Lake`` in the same directory, and its surrogate keys may differ.
    Once schema evolution is enabled with ``widen``, it stays enabled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base: Inputs | None = None,
        batch_bytes: int = BATCH_BYTES,
        widen: bool = False,
    ):
        super().__init__(spark, path, base)
        self._refresh = StarRefresh(spark, f"{path}/incremental", self.base, widen)
        self.batch_bytes = batch_bytes
        self.store, self.widen = self._refresh.store, self._refresh.widen

    def transform(self) -> None:
        logs = [self.logs.stream(feed, self.batch_bytes) for feed in FEEDS]
        self._refresh.job(*logs).catch_up(f"{self.path}/incremental/progress")

    def load(self, warehouse: Warehouse) -> Star:
        with Staging(self.spark, f"{self.path}/staging", gzip=True) as staging:
            return load_incremental(self.store.read(), staging, warehouse)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both raw logs into a new star schema, restarting the query between batches, and return its rows."""
    run_dir = run_folder(spark, "incremental_refresh")
    refresh = StarRefresh(spark, run_dir)
    backfill_logs(refresh.job, Inputs(spark, data_dir), f"{run_dir}/progress")
    return list_star(refresh.store.read())


def incremental_hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the logs, run incremental ETL on the recorded polls in batches, and return the warehouse rows."""
    inputs = Inputs(spark, data_dir)
    run_dir = run_folder(spark, "incremental_hourly_run")
    base_star = inputs.stored_star()
    warehouse = CatalogWarehouse.new_in(spark, run_dir)
    restore(spark, base_star, warehouse)
    lake = IncrementalLake(spark, run_dir, inputs)
    first_new_keys = run_concurrently(
        spark, [partial(lake.store[table].next_value, table.key) for table in base_star]
    )
    lake.transform()
    star = lake.load(warehouse)

    geocoder, feeds = load_recorded_service(inputs)
    run_epoch = timestamp_to_epoch("run_at")
    num_batches = batch_count(spark, inputs.path("feed_responses"))
    boundaries = [
        epoch_to_timestamp(lit(epoch))
        for epoch in quantile_boundaries(feeds.responses, run_epoch, num_batches)
    ]
    for batch_filter in range_predicates(col("run_at"), boundaries):
        batch_feeds = RecordedFeeds(feeds.responses.filter(batch_filter))
        star = IncrementalLake(spark, run_dir).run(
            inputs.city_list(), geocoder, batch_feeds, warehouse
        )

    star_with_stored_keys = {
        table: star[table].withColumn(
            "stored_sk", when(col(table.key) < first_new_key, col(table.key))
        )
        for table, first_new_key in zip(base_star, first_new_keys, strict=True)
    }
    return list_star(star_with_stored_keys, "stored_sk")
