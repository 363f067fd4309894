"""Tests for reports on small, hand-written datasets with easily verified results."""

from airstar.analytics.air_quality import (
    count_hours_by_aqi_level,
    rank_cities,
    summarize_daily_air_quality,
)
from airstar.analytics.time_series import (
    find_episodes,
    fit_trends,
    interpolate_gaps,
    compute_rolling_means,
)
from airstar.analytics.weather_links import join_weather_as_of
from tests.compare import assert_same_rows
from tests.rows import (
    HOUR,
    from_epoch,
    make_entry,
    make_observation,
    pollution_log,
    make_reading,
    weather_log,
)


def create_pollution_series(spark, pm2_5_by_hour, aqi=2):
    """Build a single-city pollution log from a mapping of hour to PM2.5 level."""
    return pollution_log(
        spark,
        *[
            make_entry(n, "a", make_reading(n * HOUR, aqi, pm2_5=level))
            for n, level in pm2_5_by_hour.items()
        ]
    )


def test_daily_summary_counts_readings_once_with_multiple_weather_conditions(spark):
    weather_df = weather_log(
        spark, *[make_entry(n, "a", make_observation(condition=n)) for n in range(3)]
    )
    polls = [
        ("a", 60, 10.0),
        ("a", 120, 10.0),
        ("a", HOUR, 20.0),
        ("a", 2 * HOUR, -9999.0),
        ("no weather", 0, 1.0),
    ]
    pollution_df = pollution_log(
        spark,
        *[
            make_entry(n, city, make_reading(dt, pm2_5=v))
            for n, (city, dt, v) in enumerate(polls)
        ]
    )
    assert_same_rows(
        summarize_daily_air_quality(weather_df, pollution_df),
        [("a", from_epoch(0).date(), 3, 15.0, 2)],
    )


def test_aqi_counts_use_latest_entry_per_hour_even_if_aqi_is_null(spark):
    entries = [
        make_entry(1, "a", make_reading(60, 5)),
        make_entry(2, "a", make_reading(60, None)),
        make_entry(3, "a", make_reading(0, 1)),
    ]
    assert_same_rows(
        count_hours_by_aqi_level(pollution_log(spark, *entries)),
        [("a", 1970, 1, 0, 0, 0, 0, 0, 1)],
    )


def test_rolling_mean_skips_missing_hours_without_extending_window(spark):
    means_df = compute_rolling_means(
        create_pollution_series(spark, {0: 10.0, 23: 20.0, 24: 40.0, 99: -9999.0})
    )
    assert_same_rows(
        means_df.select("pm2_5_24h", "pm2_5_hours"),
        [(10.0, 1), (15.0, 2), (30.0, 2), (None, 0)],
    )


def test_episodes_split_on_missing_hour_and_report_earliest_peak(spark):
    episodes_df = find_episodes(
        create_pollution_series(spark, {0: 5.0, 1: 9.0, 2: 9.0, 4: None}, aqi=4)
    )
    expected = [
        ("a", from_epoch(0), from_epoch(2 * HOUR), 3, 4, 9.0, from_epoch(HOUR)),
        ("a", from_epoch(4 * HOUR), from_epoch(4 * HOUR), 1, 4, None, None),
    ]
    assert_same_rows(episodes_df, expected)


def test_interpolates_only_gaps_up_to_six_hours(spark):
    filled_df = interpolate_gaps(
        create_pollution_series(spark, {0: 0.0, 3: -9999.0, 7: 14.0, 15: 1.0})
    ).filter("is_filled")
    assert_same_rows(
        filled_df.select("date_time", "pm2_5"),
        [(from_epoch(hour * HOUR), 2.0 * hour) for hour in range(1, 7)],
    )


def test_trend_slope_is_change_per_day(spark):
    trends_df = fit_trends(create_pollution_series(spark, {0: 1.0, 12: 2.0, 48: 5.0}))
    assert_same_rows(trends_df.select("pollutant", "change_per_day"), [("pm2_5", 2.0)])


def test_city_ranking_breaks_ties_by_code_point(spark):
    cities = ["\U0002000b", "Ａ", "a", "Z"]
    ranking_df = rank_cities(
        pollution_log(
            spark,
            *[make_entry(n, city, make_reading()) for n, city in enumerate(cities)]
        ),
        places=3,
    )
    assert_same_rows(
        ranking_df.select("place", "city"), [(1, "Z"), (2, "a"), (3, "Ａ")]
    )


def test_weather_as_of_join_uses_inclusive_two_hour_lookback(spark):
    timestamps = [HOUR - 1, HOUR, 3 * HOUR, 3 * HOUR + 1]
    pollution_df = pollution_log(
        spark,
        *[make_entry(n, "a", make_reading(dt)) for n, dt in enumerate(timestamps)]
    )
    joined_df = join_weather_as_of(
        weather_log(spark, make_entry(7, "a", make_observation(HOUR))), pollution_df
    )
    assert_same_rows(
        joined_df.select("entry_id", "weather_entry_id"),
        [(0, None), (1, 7), (2, 7), (3, None)],
    )
