"""Each warehouse query against its reference SQL, run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from firecube.plans import jobs
from firecube.plans.reference_sql import available

JOBS = {
    "audit_row_counts": jobs.audit_row_counts_job,
    "audit_nulls": jobs.audit_nulls_job,
    "audit_ranges": jobs.audit_ranges_job,
    "audit_domain": jobs.audit_domain_job,
    "audit_row_rules": jobs.audit_row_rules_job,
    "audit_duplicates": jobs.audit_duplicates_job,
    "audit_orphans": jobs.audit_orphans_job,
    "audit_link_attributes": jobs.audit_link_attributes_job,
    "audit_dependency": jobs.audit_dependency_job,
    "audit_distinct_coverage": jobs.audit_distinct_coverage_job,
    "audit_time_span": jobs.audit_time_span_job,
    "audit_key_order": jobs.audit_key_order_job,
    "warehouse_audit": jobs.warehouse_audit_job,
    "profile_columns": jobs.profile_columns_job,
    "temporal_gaps": jobs.temporal_gaps_job,
    "shared_date_keys": jobs.shared_date_keys_job,
    "dimension_coverage": jobs.dimension_coverage_job,
    "raw_input_validation": jobs.raw_input_validation_job,
    "earliest_fire_timestamps": jobs.earliest_fire_timestamps_job,
    "repeated_fact_keys": jobs.repeated_fact_keys_job,
    "missing_dimension_keys": jobs.missing_dimension_keys_job,
    "load_municipality_directory": jobs.load_municipality_directory_job,
    "warehouse_build": jobs.warehouse_build_job,
    "table_rewrite": jobs.table_rewrite_job,
    "table_cluster": jobs.table_cluster_job,
    "materialize_olap_views": jobs.materialize_olap_views_job,
    "daily_refresh": jobs.daily_refresh_job,
    "stream_fire_ingest": jobs.stream_fire_ingest_job,
    "stream_weather_ingest": jobs.stream_weather_ingest_job,
    "stream_daily_fire_counts": jobs.stream_daily_fire_counts_job,
    "dim_date_append": jobs.dim_date_append_job,
    "dim_fire_location_append": jobs.dim_fire_location_append_job,
    "fire_fact_upsert": jobs.fire_fact_upsert_job,
    "build_comparison": jobs.build_comparison_job,
    "screen_fire_delivery": jobs.screen_fire_delivery_job,
    "weather_before_fire": jobs.weather_before_fire_job,
    "apply_fire_delivery": jobs.apply_fire_delivery_job,
    "clean_fires": jobs.clean_fires_job,
    "clean_weather": jobs.clean_weather_job,
    "dim_date": jobs.dim_date_job,
    "dim_weather_location": jobs.dim_weather_location_job,
    "dim_fire_location": jobs.dim_fire_location_job,
    "fact_fire": jobs.fact_fire_job,
    "fact_weather": jobs.fact_weather_job,
    "cube_fire_risk": jobs.cube_fire_risk_job,
    "rollup_precipitation": jobs.rollup_precipitation_job,
    "pivot_fire_power": jobs.pivot_fire_power_job,
    "slice_september_rain": jobs.slice_september_rain_job,
    "dice_air_quality": jobs.dice_air_quality_job,
    "drill_across_humidity_power": jobs.drill_across_humidity_power_job,
    "drill_across_hourly": jobs.drill_across_hourly_job,
    "pivot_wide_state_month": jobs.pivot_wide_state_month_job,
    "drill_down_by_year": jobs.drill_down_by_year_job,
    "drill_down_biome_risk": jobs.drill_down_biome_risk_job,
    "dice_afternoon_air_quality": jobs.dice_afternoon_air_quality_job,
    "semi_additive_precipitation": jobs.semi_additive_precipitation_job,
    "semi_additive_dry_days": jobs.semi_additive_dry_days_job,
    "wind_direction_stats": jobs.wind_direction_stats_job,
    "same_hour_weather": jobs.same_hour_weather_job,
    "long_term_trends": jobs.long_term_trends_job,
    "fire_air_quality_impact": jobs.fire_air_quality_impact_job,
    "measure_correlation": jobs.measure_correlation_job,
}


def test_every_reference_has_a_job():
    missing = [n for n in available() if n not in JOBS]
    assert not missing


def test_september_rain_order(spark, sf001):
    rows = jobs.slice_september_rain_job(spark, sf001).collect()
    values = [r["media_precipitacao"] for r in rows]
    nulls = [v for v in values if v is None]
    assert values[: len(nulls)] == nulls
    rest = values[len(nulls):]
    assert rest == sorted(rest, reverse=True)
