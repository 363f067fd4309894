"""Analysis of pollution against time-aligned weather, which the star schema's join on city cannot provide."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from airstar.analytics.series import (
    extract_first_readings,
    hourly,
    hourly_readings,
    observations,
)
from airstar.functions.measures import (
    AQI_LEVELS,
    POOR_AQI_LEVELS,
    ZERO_CELSIUS_IN_KELVIN,
    null_if_negative,
    has_variation,
)
from airstar.functions.times import HOUR, epoch_to_timestamp
from airstar.operators.joins import join_as_of
from airstar.schemas import POLLUTANTS
from airstar.sources.inputs import Inputs

WEATHER_FACTORS = ("temp", "humidity", "pressure")

# The correlation matrix has determinant 1 for uncorrelated factors. Below this threshold, they count as collinear.
MIN_DETERMINANT = 1e-12


def join_hourly_feeds(
    weather_log: DataFrame,
    pollution_log: DataFrame,
    weather_columns: Sequence[str],
    pollution_columns: Sequence[str],
) -> DataFrame:
    """Inner-join the given columns of both hourly series on hour and city, reusing their existing partitioning."""
    hourly_weather = hourly(observations(weather_log), *weather_columns).drop("dt")
    return hourly_weather.join(
        hourly_readings(pollution_log, *pollution_columns).drop("dt"), ["hour", "city"]
    )


def join_weather_as_of(
    weather_log: DataFrame, pollution_log: DataFrame, max_age: int = 2 * HOUR
) -> DataFrame:
    """Left-join each reading to its city's latest weather observation from at most ``max_age`` seconds earlier."""
    readings_df = extract_first_readings(pollution_log).select(
        "entry_id", "city", "dt", "aqi", "pm2_5"
    )
    weather_df = observations(weather_log).select(
        "entry_id", "city", "dt", "weather_id", "temp", "humidity"
    )
    joined_df = join_as_of(
        readings_df.filter(isnotnull("dt")),
        weather_df.filter(isnotnull("dt")),
        key="city",
        time="dt",
        row_id="entry_id",
        tolerance=max_age,
        name="weather",
    )
    return joined_df.select(
        "entry_id",
        "city",
        epoch_to_timestamp("dt").alias("reading_at"),
        "aqi",
        "pm2_5",
        col("weather.entry_id").alias("weather_entry_id"),
        epoch_to_timestamp("weather.dt").alias("observed_at"),
        "weather.weather_id",
        col("weather.temp").alias("main_temp"),
        col("weather.humidity").alias("main_humidity"),
    )


def compare_conditions(weather_log: DataFrame, pollution_log: DataFrame) -> DataFrame:
    """Compute mean pollutant levels and the share of hours with a poor AQI per weather condition."""
    aqi = col("aqi")
    return (
        join_hourly_feeds(
            weather_log, pollution_log, ["weather_id"], ["aqi", "pm2_5", "o3"]
        )
        .filter(isnotnull("weather_id"))
        .groupBy("weather_id")
        .agg(
            count("*").alias("city_hours"),
            count_distinct("city").alias("cities"),
            avg(null_if_negative("pm2_5")).alias("mean_pm2_5"),
            avg(null_if_negative("o3")).alias("mean_o3"),
            avg(
                when(aqi.isin(*AQI_LEVELS), aqi.isin(*POOR_AQI_LEVELS).cast("int"))
            ).alias("poor_share"),
        )
    )


def compute_weather_correlations(
    weather_log: DataFrame, pollution_log: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation per city, weather factor and pollutant; null if either variable is constant."""

    def summarize_factor(factor: str) -> Column:
        level = when(isnotnull(factor), col("level"))
        coefficient = greatest(lit(-1.0), least(lit(1.0), _safe_corr(factor, level)))
        return struct(
            lit(factor).alias("factor"),
            "pollutant",
            count(factor).alias("paired_hours"),
            when(has_variation(factor) & has_variation(level), coefficient).alias(
                "correlation"
            ),
        )

    return (
        join_hourly_feeds(weather_log, pollution_log, WEATHER_FACTORS, POLLUTANTS)
        .unpivot(["city", *WEATHER_FACTORS], list(POLLUTANTS), "pollutant", "level")
        .filter("level >= 0")
        .groupBy("city", "pollutant")
        .agg(array(*map(summarize_factor, WEATHER_FACTORS)).alias("summaries"))
        .select("city", inline("summaries"))
        .filter(col("paired_hours") >= min_hours)
    )


def regress_on_weather(
    weather_log: DataFrame, pollution_log: DataFrame, min_hours: int = 48
) -> DataFrame:
    """Fit a per-city OLS regression of ln(1 + PM2.5) on degrees Celsius, humidity and pressure above 1000 hPa.

    One aggregation computes each city's means, standard deviations and correlations. The three normal equations are
    then solved with column expressions, so a city's rows are never collected in one place. All estimates are null if
    there is no unique solution.
    """
    features = {
        "per_kelvin": col("temp") - ZERO_CELSIUS_IN_KELVIN,
        "per_humidity": col("humidity"),
        "per_hpa": col("pressure") - 1000,
    }
    variables = [*features, "target"]
    moments = (
        join_hourly_feeds(weather_log, pollution_log, WEATHER_FACTORS, ["pm2_5"])
        .filter("pm2_5 >= 0")
        .dropna(subset=WEATHER_FACTORS)
        .withColumns(features | {"target": log1p("pm2_5")})
        .groupBy("city")
        .agg(
            count("*").alias("paired_hours"),
            *[avg(name).alias(f"mean_{name}") for name in variables],
            *[
                when(has_variation(name), stddev_pop(name)).alias(f"deviation_{name}")
                for name in variables
            ],
            *[
                coalesce(_safe_corr(a, b), lit(0.0)).alias(f"r_{a}_{b}")
                for a, b in combinations(variables, 2)
            ],
        )
        .filter(col("paired_hours") >= min_hours)
    )

    r12, r13, r23 = (col(f"r_{a}_{b}") for a, b in combinations(features, 2))
    target_corrs = [col(f"r_{name}_target") for name in features]
    adjugate = [
        [1 - r23 * r23, r13 * r23 - r12, r12 * r23 - r13],
        [r13 * r23 - r12, 1 - r13 * r13, r12 * r13 - r23],
        [r12 * r23 - r13, r12 * r13 - r23, 1 - r12 * r12],
    ]
    determinant = _dot(adjugate[0], [lit(1), r12, r13])
    all_features_vary = expr(
        " AND ".join(f"deviation_{name} IS NOT NULL" for name in features)
    )
    divisor = when(all_features_vary & (determinant > MIN_DETERMINANT), determinant)
    standardized_coefs = {
        name: _dot(row, target_corrs) / divisor
        for name, row in zip(features, adjugate, strict=True)
    }

    target_stddev = coalesce("deviation_target", lit(0.0))
    slopes = [col(name) for name in features]
    means = [col(f"mean_{name}") for name in features]
    return (
        moments.withColumns(standardized_coefs)
        .withColumn(
            "r_squared", when(isnotnull("deviation_target"), _dot(slopes, target_corrs))
        )
        .withColumns(
            {
                name: col(name) * target_stddev / col(f"deviation_{name}")
                for name in features
            }
        )
        .withColumn("intercept", col("mean_target") - _dot(slopes, means))
        .select("city", "paired_hours", "intercept", *features, "r_squared")
    )


def _safe_corr(a: str, b: Column | str) -> Column:
    """Aggregate like ``corr``, but return null instead of raising when either column is constant."""
    return try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))


def _dot(left: Sequence[Column], right: Sequence[Column]) -> Column:
    return sum(a * b for a, b in zip(left, right, strict=True))


def weather_at_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pollution reading to the latest weather observation from the preceding two hours."""
    return join_weather_as_of(*Inputs(spark, data_dir).logs())


def pollution_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize air quality by the weather condition observed in the same hour."""
    return compare_conditions(*Inputs(spark, data_dir).logs())


def weather_pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature, humidity and pressure with each pollutant in each city."""
    return compute_weather_correlations(*Inputs(spark, data_dir).logs())


def fit_weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of weather on each city's PM2.5, so it can be separated from underlying trends."""
    return regress_on_weather(*Inputs(spark, data_dir).logs())
