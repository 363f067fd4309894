"""Tests for estimates and models against exact brute-force results or held-out data."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from airstar.analytics.air_quality import PERCENTILES, approx_pollutant_percentiles
from airstar.analytics.models import (
    backtest_forecast,
    classify_aqi,
    cluster_cities,
    cluster_city_profiles,
    forecast_pm2_5,
    predict_aqi,
)
from airstar.analytics.weather_links import (
    compute_weather_correlations,
    fit_weather_effects,
    regress_on_weather,
)
from airstar.quality.coverage import approx_coverage_counts
from airstar.schemas import POLLUTANTS, POLLUTION
from airstar.sources.inputs import Inputs
from airstar.sql_specs import spec_sql
from tests.compare import assert_same_rows, normalized_rows, run_spec, run_sql
from tests.rows import (
    HOUR,
    START,
    from_epoch,
    make_entry,
    pollution_log,
    make_reading,
    weather_log,
)

DATA_FIXTURES = ["odd_dir", "sample_dir", "empty_dir"]
HOURS_PER_WEEK = 168


def distinct_readings(data_dir):
    readings = run_spec(data_dir, "readings").to_pandas().drop_duplicates("entry_id")
    levels = readings[list(POLLUTANTS)]
    return readings.assign(**levels.where(levels >= 0))


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_approx_percentiles_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    levels = distinct_readings(data_dir).melt("city", list(POLLUTANTS)).dropna()
    values_by_group = {
        key: group["value"].to_numpy()
        for key, group in levels.groupby(["city", "variable"])
    }
    actual = normalized_rows(approx_pollutant_percentiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(values_by_group)
    for city, pollutant, reading_count, *estimates in actual:
        values = values_by_group[city, pollutant]
        assert reading_count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(PERCENTILES.values(), estimates, strict=True):
            ranks = np.arange((values < estimate).sum(), (values <= estimate).sum()) + 1
            assert (
                abs(ranks - quantile * reading_count).min() <= 0.005 * reading_count + 1
            )


def test_undefined_statistics_are_null_for_collinear_or_constant_data(spark):
    rng = Random(1)
    weather_entries = []
    pollution_entries = []
    for hour in range(50):
        a, b, c = (rng.randrange(40) for _ in range(3))
        cities = {
            "collinear": (a, b, a + 2 * b, c),
            "fixed input": (0, b, c, a),
            "fixed output": (a, b, c, 0),
        }
        for city, (temp_offset, humidity, pressure, level) in cities.items():
            main = {
                "temp": 280.1 + temp_offset / 10,
                "humidity": humidity,
                "pressure": pressure,
            }
            weather_entries.append(
                make_entry(
                    len(weather_entries), city, {"dt": hour * HOUR, "main": main}
                )
            )
            pollution_entries.append(
                make_entry(
                    len(pollution_entries),
                    city,
                    make_reading(hour * HOUR, pm2_5=level + 0.1),
                )
            )
    logs = weather_log(spark, *weather_entries), pollution_log(
        spark, *pollution_entries
    )
    expected = [(city, 50, *[None] * 5) for city in ("collinear", "fixed input")]
    assert_same_rows(
        regress_on_weather(*logs),
        [*expected, ("fixed output", 50, np.log1p(0.1), 0.0, 0.0, 0.0, None)],
    )
    null_counts_df = (
        compute_weather_correlations(*logs)
        .where("correlation IS NULL")
        .groupBy("city")
        .count()
    )
    assert_same_rows(null_counts_df, [("fixed input", 1), ("fixed output", 3)])


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_city_clustering_converges_and_is_deterministic(spark, request, data):
    data_dir = request.getfixturevalue(data)
    readings_by_city = distinct_readings(data_dir).groupby("city")
    profiles = np.log1p(readings_by_city[list(POLLUTANTS)].mean()).dropna()
    profiles = (profiles - profiles.mean()) / profiles.std(ddof=0).where(
        lambda stddev: stddev > 1e-12, np.inf
    )

    actual = cluster_city_profiles(spark, data_dir).toArrow()
    clusters = actual.to_pandas().set_index("city").sort_index()
    centroids = profiles.groupby(clusters.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (
        clusters.entries.to_dict() == readings_by_city.size()[profiles.index].to_dict()
    )
    assert np.allclose(
        clusters.distance, distances[range(len(clusters)), clusters.cluster_no]
    )
    assert (distances.argmin(axis=1) == clusters.cluster_no).mean() >= 0.99
    assert_same_rows(
        cluster_cities(Inputs(spark, data_dir).log(POLLUTION).repartition(7)), actual
    )


def test_aqi_classifier_outperforms_majority_class_baseline(spark, sample_dir):
    readings = distinct_readings(sample_dir).dropna(subset=["dt", *POLLUTANTS])
    is_holdout = readings.dt > readings.dt.max() - np.timedelta64(7, "D")
    majority_class = Counter(
        readings.aqi[~is_holdout & readings.aqi.between(1, 5)]
    ).most_common(1)[0][0]

    predictions = classify_aqi(spark, sample_dir).toPandas()
    labelled = predictions.dropna(subset="aqi")
    assert sorted(predictions.entry_id) == sorted(readings.entry_id[is_holdout])
    assert (
        predictions.predicted_aqi.between(1, 5).all()
        and labelled.aqi.between(1, 5).all()
    )
    assert (labelled.predicted_aqi != labelled.aqi).mean() <= (
        labelled.aqi != majority_class
    ).mean() / 2


def test_forecast_outperforms_persistence_baseline(spark, sample_dir):
    actual = forecast_pm2_5(spark, sample_dir).toArrow()
    expected = run_sql(
        sample_dir,
        f"""
        WITH known AS (SELECT * FROM ({spec_sql("hourly_readings")}) WHERE pm2_5 IS NOT NULL)
        SELECT city, later.date_time, later.pm2_5 AS actual, earlier.pm2_5 AS baseline
        FROM known later JOIN known earlier USING (city)
        WHERE earlier.date_time = later.date_time - INTERVAL 6 HOURS
          AND later.date_time > (SELECT max(date_time) - INTERVAL 168 HOURS FROM known)
        """,
    )
    assert_same_rows(actual.drop_columns("predicted"), expected)
    forecasts = actual.to_pandas()
    assert forecasts.predicted.between(0, 1e6).all()
    assert (forecasts.predicted - forecasts.actual).abs().mean() < 0.9 * (
        forecasts.baseline - forecasts.actual
    ).abs().mean()


def test_forecast_has_no_data_leakage_within_six_hour_horizon(spark):
    def run_backtest(levels):
        log_df = pollution_log(
            spark,
            *[
                make_entry(n, "a", make_reading(START + n * HOUR, pm2_5=v))
                for n, v in enumerate(levels)
            ],
        )
        return normalized_rows(
            backtest_forecast(log_df).select("date_time", "predicted")
        )

    rng = Random(2)
    levels = [rng.uniform(5, 50) for _ in range(2 * HOURS_PER_WEEK)]
    original = run_backtest(levels)
    perturbed = run_backtest(levels[:HOURS_PER_WEEK] + [999.0] * HOURS_PER_WEEK)
    assert original[0][0] == from_epoch(START + HOURS_PER_WEEK * HOUR)
    assert_same_rows(original[:6], perturbed[:6])
    assert original[6] != perturbed[6]


def test_models_handle_empty_and_single_example_training_sets(
    spark, odd_dir, empty_dir
):
    assert_same_rows(
        classify_aqi(spark, odd_dir).select("predicted_aqi").distinct(), [(None,)]
    )
    assert_same_rows(
        forecast_pm2_5(spark, odd_dir).select(expr("predicted = baseline")).distinct(),
        [(True,)],
    )
    assert all(
        job(spark, empty_dir).isEmpty()
        for job in (classify_aqi, forecast_pm2_5, cluster_city_profiles)
    )

    levels = dict.fromkeys(POLLUTANTS, 4.0)
    log_df = pollution_log(
        spark,
        *[
            make_entry(hour, "a", make_reading(hour * HOUR, 3, **levels))
            for hour in (0, 6, 500, 506)
        ],
    )
    assert_same_rows(predict_aqi(log_df).select("predicted_aqi"), [(3,), (3,)])
    assert_same_rows(
        predict_aqi(log_df.where("entry_id > 0")).select("predicted_aqi"), [(3,), (3,)]
    )
    assert_same_rows(backtest_forecast(log_df).select("predicted"), [(4.0,)])
    assert_same_rows(cluster_cities(log_df), [("a", 4, 0, 0.0)])
