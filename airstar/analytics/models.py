"""Models trained on the pollution log: city clustering, AQI classification and short-range PM2.5 forecasting."""

from __future__ import annotations

import math

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    covar_pop,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    pmod,
    sin,
    stddev_pop,
    struct,
    when,
)

from airstar.analytics.series import (
    deduplicate_entries,
    extract_first_readings,
    get_hourly_pm2_5,
)
from airstar.functions.measures import AQI_LEVELS, null_if_negative
from airstar.functions.times import DAY, HOUR, epoch_to_timestamp
from airstar.operators.clustering import k_means
from airstar.runtime import materialize
from airstar.schemas import POLLUTANTS, POLLUTION
from airstar.sources.inputs import Inputs

HOLDOUT_SECONDS = 7 * DAY
FORECAST_FEATURES = ["above_usual", "above_recent", "daily_wave", "half_daily_wave"]

# Floating-point sums vary slightly with summation order. Rounding keeps equal profiles equal on any Spark cluster,
# and the minimum standard deviation prevents standardization from amplifying that noise.
_PROFILE_DECIMAL_PLACES = 12
_MIN_DEVIATION = 1e-9


def cluster_cities(pollution_log: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster cities by standardized ln(1 + mean) pollutant levels, excluding cities that lack any pollutant."""
    log_means = [
        F.round(log1p(avg(null_if_negative(name))), _PROFILE_DECIMAL_PLACES).alias(name)
        for name in POLLUTANTS
    ]
    readings = deduplicate_entries(
        extract_first_readings(pollution_log), "city", *POLLUTANTS
    )
    cities = materialize(
        readings.groupBy("city").agg(count("*").alias("entries"), *log_means).dropna()
    )
    scaling_stats = [
        struct(avg(name), coalesce(stddev_pop(name), lit(0.0))) for name in POLLUTANTS
    ]
    standardized = [
        (col(name) - mean) / stddev if stddev > _MIN_DEVIATION else lit(0.0)
        for name, (mean, stddev) in zip(
            POLLUTANTS, cities.agg(*scaling_stats).first(), strict=True
        )
    ]
    profiles = cities.select("city", "entries", array(*standardized).alias("profile"))
    return k_means(profiles, "city", "profile", num_clusters).drop("profile")


def predict_aqi(pollution_log: DataFrame) -> DataFrame:
    """Predict the AQI of the last week's complete readings from their pollutant levels, training on earlier readings.

    The AQI is the worst of several per-pollutant bands, a threshold rule that suits a decision tree.
    """
    complete = extract_first_readings(pollution_log).filter(
        " AND ".join(f"{name} >= 0" for name in ("dt", *POLLUTANTS))
    )
    labelled = complete.withColumn(
        "aqi", when(col("aqi").isin(*AQI_LEVELS), col("aqi"))
    )
    readings = materialize(
        deduplicate_entries(labelled, "city", "dt", "aqi", *POLLUTANTS)
    )
    is_holdout = _is_in_holdout(readings, "dt")

    readings = VectorAssembler(
        inputCols=list(POLLUTANTS), outputCol="features"
    ).transform(readings)
    train_df = readings.filter(~is_holdout & isnotnull("aqi"))
    holdout_df = readings.filter(is_holdout)
    if train_df.isEmpty():
        predictions = holdout_df.withColumn("prediction", lit(None))
    else:
        tree = DecisionTreeClassifier(
            labelCol="aqi", maxDepth=8, maxBins=128, minInstancesPerNode=3, seed=0
        )
        predictions = tree.fit(train_df).transform(holdout_df)
    return predictions.select(
        "entry_id",
        "city",
        "aqi",
        col("prediction").cast("bigint").alias("predicted_aqi"),
    )


def backtest_forecast(pollution_log: DataFrame, horizon_hours: int = 6) -> DataFrame:
    """Forecast the last week's hourly PM2.5 ``horizon_hours`` ahead, training only on data before that week.

    The ``baseline`` is a persistence (no-change) forecast. A single linear model for all cities predicts the change
    in ln(1 + PM2.5) from the current level's deviation from past means and from the city's daily seasonality.
    """
    features_df = materialize(
        _build_forecast_features(get_hourly_pm2_5(pollution_log), horizon_hours * HOUR)
    )
    is_holdout = _is_in_holdout(features_df, "hour")
    examples = features_df.filter(isnotnull("baseline")).withColumn(
        "change", log1p("actual") - log1p("baseline")
    )

    train_df = examples.filter(~is_holdout)
    if train_df.isEmpty():
        predicted = col("baseline")
    else:
        assembled_df = VectorAssembler(
            inputCols=FORECAST_FEATURES, outputCol="features"
        ).transform(train_df)
        model = LinearRegression(labelCol="change", solver="normal", regParam=1e-4).fit(
            assembled_df
        )
        terms = zip(model.coefficients, FORECAST_FEATURES, strict=True)
        change = model.intercept + sum(
            float(weight) * col(name) for weight, name in terms
        )
        predicted = greatest(expm1(log1p("baseline") + change), lit(0.0))
    return examples.filter(is_holdout).select(
        "city",
        epoch_to_timestamp("hour").alias("date_time"),
        "actual",
        "baseline",
        predicted.alias("predicted"),
    )


def _build_forecast_features(hourly_df: DataFrame, horizon: int) -> DataFrame:
    """Return each hour's ``actual`` value with the features available ``horizon`` seconds earlier.

    No window extends past that cutoff, which prevents data leakage.
    """
    city_window = Window.partitionBy("city").orderBy("hour")
    history_window = city_window.rangeBetween(Window.unboundedPreceding, -horizon)
    level, hour = col("level"), col("hour")

    def estimate_seasonal_change(period: int) -> Column:
        """Return the change over the horizon in a sinusoid of this period fitted to the city's history."""
        start, end = (
            2 * math.pi * pmod(epoch, lit(period)) / period
            for epoch in (hour - horizon, hour)
        )
        return sum(
            covar_pop(level, fn(end)).over(history_window) * (fn(end) - fn(start))
            for fn in (cos, sin)
        )

    baseline = F.max("pm2_5").over(city_window.rangeBetween(-horizon, -horizon))
    recent_mean = avg(level).over(
        city_window.rangeBetween(-horizon - DAY + HOUR, -horizon)
    )
    return hourly_df.withColumn("level", log1p("pm2_5")).select(
        "city",
        "hour",
        col("pm2_5").alias("actual"),
        baseline.alias("baseline"),
        (log1p(baseline) - avg(level).over(history_window)).alias("above_usual"),
        (log1p(baseline) - recent_mean).alias("above_recent"),
        estimate_seasonal_change(DAY).alias("daily_wave"),
        estimate_seasonal_change(DAY // 2).alias("half_daily_wave"),
    )


def _is_in_holdout(df: DataFrame, time_column: str) -> Column:
    max_time = df.agg(F.max(time_column)).first()[0]
    return lit(max_time) - col(time_column) < HOLDOUT_SECONDS


def cluster_city_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four groups with similar pollutant profiles."""
    return cluster_cities(Inputs(spark, data_dir).log(POLLUTION))


def classify_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the air-quality index for the last week's readings, alongside the reported index where available."""
    return predict_aqi(Inputs(spark, data_dir).log(POLLUTION))


def forecast_pm2_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest six-hour PM2.5 forecasts against the last week's actual values."""
    return backtest_forecast(Inputs(spark, data_dir).log(POLLUTION))
