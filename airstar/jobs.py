"""Registry of built-in jobs. Each takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airstar.analytics import (
    air_quality,
    airsheds,
    models,
    star_reports,
    time_series,
    weather_links,
)
from airstar.maintenance import compaction, key_repair, members, run_repair
from airstar.plans import (
    deliveries,
    dimensions,
    extract,
    facts,
    flat_files,
    hourly,
    landing,
    lookups,
    normalize,
    publish,
    schema_drift,
    transform,
    widening,
)
from airstar.quality import coverage, feeds, service_health, star_audit
from airstar.streaming import ingest, monitors, refresh

Job = Callable[[SparkSession, str], DataFrame]

JOBS_BY_TOPIC: dict[str, list[Job]] = {
    "Whole runs": [
        hourly.hourly_run,
        refresh.incremental_hourly_run,
        extract.extract_polls,
        transform.build_star,
        transform.refresh_star,
        widening.widen_star,
        transform.transform_log_files,
        publish.publish_star,
        publish.top_up_warehouse,
    ],
    "Polling and landing": [
        extract.geocode_locations,
        extract.format_request_urls,
        extract.poll_feeds,
        landing.append_raw_log,
        landing.import_keyed_logs,
        landing.export_keyed_logs,
        landing.salvage_corrupt_logs,
        landing.quarantine_corrupt_json,
    ],
    "Flattening": [
        normalize.normalize_weather,
        normalize.normalize_pollution,
        schema_drift.unify_record_schema,
        schema_drift.widen_fact_measures,
    ],
    "Single tables of the star": [
        dimensions.build_date_dim,
        dimensions.build_weather_dim,
        dimensions.build_location_dim,
        facts.build_weather_fact,
        facts.build_pollutants_fact,
        dimensions.upsert_date_dim,
        dimensions.upsert_weather_dim,
        dimensions.upsert_location_dim,
        facts.append_weather_fact,
        facts.append_pollutants_fact,
        facts.reappend_weather_fact,
        lookups.lookup_reading_keys,
        lookups.lookup_observation_keys,
    ],
    "CSV in and out": [
        deliveries.bulk_load_csv,
        deliveries.load_staged_batches,
        deliveries.union_stored_csv,
        deliveries.consolidate_staged_readings,
        publish.export_weather_csv,
        flat_files.migrate_flat_files,
        flat_files.refresh_csv_star,
    ],
    "Streams": [
        refresh.incremental_refresh,
        ingest.stream_land_polls,
        ingest.stream_import_log_files,
        monitors.stream_daily_air_quality,
        monitors.stream_latest_conditions,
        monitors.stream_aqi_alerts,
    ],
    "Reports": [
        air_quality.daily_air_quality,
        air_quality.monthly_aqi_hours,
        air_quality.most_polluted_cities,
        air_quality.local_hour_profile,
        air_quality.approx_pollutant_percentiles,
        time_series.rolling_pollutant_means,
        time_series.pollution_episodes,
        time_series.pollution_spikes,
        time_series.fill_short_gaps,
        time_series.pollution_trend,
        star_reports.pollution_rollup,
        star_reports.daily_weather_summary,
        weather_links.weather_at_reading,
        weather_links.pollution_by_condition,
        weather_links.weather_pollutant_correlation,
        airsheds.airshed_groups,
    ],
    "Models": [
        weather_links.fit_weather_effects,
        models.cluster_city_profiles,
        models.classify_aqi,
        models.forecast_pm2_5,
    ],
    "Quality": [
        feeds.join_feeds_by_city,
        feeds.reconcile_feeds,
        feeds.poll_gaps,
        feeds.arrival_delays,
        feeds.measure_quality,
        feeds.stuck_readings,
        service_health.request_outcomes,
        service_health.geocode_drift,
        coverage.approx_coverage_counts,
        star_audit.audit_star_integrity,
        star_audit.location_history,
    ],
    "Maintenance": [
        compaction.compact_raw_log,
        compaction.compact_stored_facts,
        key_repair.repair_shifted_keys,
        run_repair.repair_renumbered_runs,
        members.merge_repeated_members,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}
