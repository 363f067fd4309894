"""Tables for dashboards: daily air quality, the latest conditions, and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    floor,
    isnotnull,
    lit,
    try_divide,
    when,
)

from airstar.analytics.series import extract_first_readings, observations
from airstar.functions.measures import WORST_AQI, null_if_negative
from airstar.functions.times import (
    HOUR,
    epoch_to_date,
    epoch_to_timestamp,
    timestamp_to_epoch,
)
from airstar.operators.columns import union_by_name
from airstar.operators.joins import build_pushdown_filter
from airstar.runtime import run_folder
from airstar.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    FEEDS,
    POLLUTION,
    STRING,
    TIMESTAMP,
    struct,
)
from airstar.sources.inputs import Inputs
from airstar.sources.tables import AppendTable, KeyedTable
from airstar.streaming.backfill import backfill_logs
from airstar.streaming.memory import DeduplicationStore
from airstar.streaming.runner import StreamJob

# An alert ends once this many seconds pass without a reading at the worst AQI level.
ALERT_GAP = 2 * HOUR

ALERTS = struct(
    city=STRING,
    started_at=TIMESTAMP,
    last_seen_at=TIMESTAMP,
    entries=BIGINT,
    peak_pm2_5=DOUBLE,
)
CONDITIONS = struct(
    city=STRING,
    observed_at=TIMESTAMP,
    weather_id=BIGINT,
    main_temp=DOUBLE,
    main_humidity=BIGINT,
    reading_at=TIMESTAMP,
    aqi=BIGINT,
    pm2_5=DOUBLE,
)
_DAILY_AGGREGATES = struct(
    city=STRING,
    date=DATE,
    entries=BIGINT,
    sum_pm2_5=DOUBLE,
    count_pm2_5=BIGINT,
    max_pm2_5=DOUBLE,
    worst_aqi=BIGINT,
)
_READINGS = struct(
    entry_id=BIGINT, city=STRING, dt=BIGINT, date=DATE, aqi=BIGINT, pm2_5=DOUBLE
)


def _timestamped_readings(pollution_log: DataFrame) -> DataFrame:
    readings = extract_first_readings(pollution_log).filter(isnotnull("dt"))
    return readings.withColumn("date", epoch_to_date("dt")).select(*_READINGS.names)


def _readings_dedup_store(spark: SparkSession, path: str) -> DeduplicationStore:
    return DeduplicationStore(
        AppendTable(spark, f"{path}/counted", _READINGS), ["entry_id"], narrow_by="date"
    )


class DailyAirQuality:
    """Air quality aggregates per city and day. Late-arriving entries update their day, with no limit on lateness."""

    def __init__(self, spark: SparkSession, path: str):
        self._counted = _readings_dedup_store(spark, path)
        self._days = KeyedTable(
            spark, f"{path}/days", _DAILY_AGGREGATES, ["city", "date"]
        )

    def job(self, pollution_log: DataFrame) -> StreamJob:
        return StreamJob(_timestamped_readings(pollution_log), self.write_batch)

    def write_batch(self, readings: DataFrame, batch_id: int) -> None:
        self._counted.add(readings, batch_id)
        new_rows = self._counted.brought_by(batch_id).select(
            "city",
            "date",
            lit(1).alias("entries"),
            null_if_negative("pm2_5").alias("sum_pm2_5"),
            null_if_negative("pm2_5").isNotNull().cast("int").alias("count_pm2_5"),
            null_if_negative("pm2_5").alias("max_pm2_5"),
            col("aqi").alias("worst_aqi"),
            lit(True).alias("is_new"),
        )
        daily_aggregates = (
            union_by_name(
                [
                    self._days.read(
                        before=batch_id, where=build_pushdown_filter(new_rows, "date")
                    ),
                    new_rows,
                ]
            )
            .groupBy("city", "date")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("entries", "sum_pm2_5", "count_pm2_5")
                ],
                *[
                    F.max(name).alias(name)
                    for name in ("max_pm2_5", "worst_aqi", "is_new")
                ],
            )
        )
        self._days.upsert(daily_aggregates.filter("is_new").drop("is_new"), batch_id)

    def read(self) -> DataFrame:
        mean = try_divide("sum_pm2_5", "count_pm2_5").alias("mean_pm2_5")
        return self._days.read().select(
            "city", "date", "entries", mean, "max_pm2_5", "worst_aqi"
        )


class LatestConditions:
    """The latest weather observation and pollution reading per city. Spark's state store holds one row per city."""

    def __init__(self, spark: SparkSession, path: str):
        self._cities = KeyedTable(spark, f"{path}/cities", CONDITIONS, ["city"])

    def job(self, weather_log: DataFrame, pollution_log: DataFrame) -> StreamJob:
        weather = F.struct("dt", "entry_id", "weather_id", "temp", "humidity").alias(
            "weather"
        )
        pollution = F.struct("dt", "entry_id", "aqi", "pm2_5").alias("pollution")
        feed_streams = [
            observations(weather_log).filter(isnotnull("dt")).select("city", weather),
            _timestamped_readings(pollution_log).select("city", pollution),
        ]
        latest = (
            union_by_name(feed_streams)
            .groupBy("city")
            .agg(*[F.max(feed).alias(feed) for feed in FEEDS])
        )
        conditions = latest.select(
            "city",
            epoch_to_timestamp("weather.dt").alias("observed_at"),
            "weather.weather_id",
            col("weather.temp").alias("main_temp"),
            col("weather.humidity").alias("main_humidity"),
            epoch_to_timestamp("pollution.dt").alias("reading_at"),
            "pollution.aqi",
            "pollution.pm2_5",
        )
        return StreamJob(conditions, self._cities.upsert, "update")

    def read(self) -> DataFrame:
        return self._cities.read()


class Alerts:
    """Readings at the worst AQI level, sessionized into alerts that a late-arriving reading may extend or merge.

    Spark's session windows would emit an alert only once a watermark closed it, so session state is kept in the table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._counted = _readings_dedup_store(spark, path)
        self._alerts = KeyedTable(
            spark, f"{path}/alerts", ALERTS, ["city", "started_at"]
        )

    def job(self, pollution_log: DataFrame) -> StreamJob:
        return StreamJob(
            _timestamped_readings(pollution_log).filter(col("aqi") == WORST_AQI),
            self.write_batch,
        )

    def write_batch(self, readings: DataFrame, batch_id: int) -> None:
        self._counted.add(readings, batch_id)
        new_readings = self._counted.brought_by(batch_id)
        merge_cutoff = epoch_to_timestamp(
            lit(new_readings.agg(F.min("dt")).first()[0]) - ALERT_GAP
        )
        existing_alerts = self._alerts.read(
            before=batch_id, where=col("last_seen_at") > merge_cutoff
        )
        self._alerts.upsert(
            _alert_changes(existing_alerts, _aggregate_spans(new_readings)), batch_id
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


def _aggregate_spans(readings: DataFrame) -> DataFrame:
    """Pre-aggregate to one span per city and ``ALERT_GAP`` tumbling window, whose readings always share an alert."""
    spans = readings.groupBy("city", floor(col("dt") / ALERT_GAP)).agg(
        epoch_to_timestamp(F.min("dt")).alias("started_at"),
        epoch_to_timestamp(F.max("dt")).alias("last_seen_at"),
        count("*").alias("entries"),
        F.max(null_if_negative("pm2_5")).alias("peak_pm2_5"),
    )
    return spans.select(*ALERTS.names)


def _alert_changes(existing_alerts: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Return upserts for new or updated alerts, and tombstones for existing alerts that now have an earlier start."""
    city_window = Window.partitionBy("city").orderBy("started_at", "is_new")
    previous_end = F.max("last_seen_at").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        timestamp_to_epoch("started_at") - timestamp_to_epoch(previous_end) < ALERT_GAP
    )
    sessionized_spans = (
        existing_alerts.withColumn("is_new", lit(False))
        .unionByName(new_spans.withColumn("is_new", lit(True)))
        .withColumn("opening", when(is_within_gap, None).otherwise(col("started_at")))
        .withColumn(
            "alert_start",
            F.max("opening").over(
                city_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    upserts = (
        sessionized_spans.groupBy("city", col("alert_start").alias("started_at"))
        .agg(
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("entries").alias("entries"),
            F.max("peak_pm2_5").alias("peak_pm2_5"),
            bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
    )
    tombstones = sessionized_spans.filter("NOT is_new AND started_at != alert_start")
    return union_by_name(
        changes.select(*ALERTS.names, lit(is_removed).alias(KeyedTable.REMOVED))
        for changes, is_removed in ((upserts, False), (tombstones, True))
    )


def stream_daily_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pollution log into a table of air quality per city and day, and return the table."""
    run_dir = run_folder(spark, "stream_daily_air_quality")
    daily_air_quality = DailyAirQuality(spark, run_dir)
    backfill_logs(
        daily_air_quality.job,
        Inputs(spark, data_dir),
        f"{run_dir}/progress",
        [POLLUTION],
    )
    return daily_air_quality.read()


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs into a table of each city's latest weather and air quality, and return the table."""
    run_dir = run_folder(spark, "stream_latest_conditions")
    conditions = LatestConditions(spark, run_dir)
    backfill_logs(conditions.job, Inputs(spark, data_dir), f"{run_dir}/progress")
    return conditions.read()


def stream_aqi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pollution log into a table of alerts, and return the table."""
    run_dir = run_folder(spark, "stream_aqi_alerts")
    alerts = Alerts(spark, run_dir)
    backfill_logs(
        alerts.job, Inputs(spark, data_dir), f"{run_dir}/progress", [POLLUTION]
    )
    return alerts.read()
