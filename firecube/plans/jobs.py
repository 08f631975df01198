"""Runnable jobs: each takes a session and the folder holding the raw tables
(``fire_detections``, ``weather_readings``, ``state_directory``,
``municipality_directory`` and, for incremental jobs, ``fire_delivery``, as
Parquet) and returns its result as a DataFrame.

Warehouse queries build the warehouse from those tables once per session
(into the shared working folder) and read the stored tables back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firecube.plans import olap, trends
from firecube.plans.cleaning import clean_fires, clean_weather
from firecube.plans.warehouse import live_names, warehouse_for


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


# ------------------------------------------------------------ cleaning


def clean_fires_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned fire detections."""
    return clean_fires(_raw(spark, source_dir, "fire_detections"))


def clean_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned weather readings."""
    return clean_weather(_raw(spark, source_dir, "weather_readings"))


# ------------------------------------------------------ warehouse tables


def dim_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension of a fresh build."""
    return warehouse_for(spark, source_dir).dim_data


def dim_weather_location_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weather location dimension of a fresh build."""
    return warehouse_for(spark, source_dir).dim_local_clima


def dim_fire_location_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fire location dimension of a fresh build."""
    return warehouse_for(spark, source_dir).dim_local_queimada


def fact_fire_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fire fact of a fresh build."""
    return warehouse_for(spark, source_dir).fct_queimada


def fact_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weather fact of a fresh build."""
    return warehouse_for(spark, source_dir).fct_clima


# ------------------------------------------------------------- OLAP


def cube_fire_risk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return olap.cube_fire_risk(warehouse_for(spark, source_dir))


def rollup_precipitation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return olap.rollup_precipitation(warehouse_for(spark, source_dir))


def drill_down_fire_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return olap.drill_down_fire_counts(warehouse_for(spark, source_dir))


def pivot_fire_power_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return olap.pivot_fire_power(warehouse_for(spark, source_dir))


def slice_september_rain_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return olap.slice_september_rain(warehouse_for(spark, source_dir))


def dice_air_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return olap.dice_air_quality(warehouse_for(spark, source_dir))


def drill_across_humidity_power_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return olap.drill_across_humidity_power(warehouse_for(spark, source_dir))


def drill_across_hourly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return olap.drill_across_hourly(warehouse_for(spark, source_dir))


def pivot_wide_state_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return olap.pivot_wide_state_month(warehouse_for(spark, source_dir))


def pivot_wide_month_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    # Column names come from the state directory, a bounded list of names.
    names = [r["nome"] for r in _raw(spark, source_dir, "state_directory").select("nome").distinct().collect()]
    return olap.pivot_wide_month_state(warehouse_for(spark, source_dir), names)


def drill_down_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return olap.drill_down_by_year(warehouse_for(spark, source_dir))


def drill_down_biome_risk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return olap.drill_down_biome_risk(warehouse_for(spark, source_dir))


def dice_afternoon_air_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return olap.dice_afternoon_air_quality(warehouse_for(spark, source_dir))


def semi_additive_precipitation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return olap.semi_additive_precipitation(warehouse_for(spark, source_dir))


def semi_additive_dry_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return olap.semi_additive_dry_days(warehouse_for(spark, source_dir))


def wind_direction_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return olap.wind_direction_stats(warehouse_for(spark, source_dir))


def same_hour_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return olap.same_hour_weather(warehouse_for(spark, source_dir))


def measure_correlation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return olap.measure_correlation(warehouse_for(spark, source_dir))


def long_term_trends_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.long_term_trends(warehouse_for(spark, source_dir))


def fire_air_quality_impact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.fire_air_quality_impact(warehouse_for(spark, source_dir))


def fire_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast of the latest twelve months beside the true counts.

    The forecast of the twelve months to come is stored as table
    ``fire_forecast_next_year``, replacing the one of the run before.
    """
    from firecube.plans.maintenance import publish
    from firecube.session import new_work_dir

    wh = warehouse_for(spark, source_dir)
    location = new_work_dir(spark, "fire-forecast")
    by_month = trends.fires_by_month(wh)
    trends.next_year_forecast(wh, by_month).write.parquet(location)
    publish(spark, "fire_forecast_next_year", location)
    return trends.fire_forecast(wh, by_month)


def olap_query_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """An example request: fire count and mean fire power per region and year,
    rolled up to region and to the grand total, for the Amazon biome in the
    dry season months."""
    from firecube.operators.aggregates import count_rows, mean

    return olap.olap_query(
        warehouse_for(spark, source_dir), "fire",
        [count_rows("n_focos"), mean("media_potencia", "potencia_radiativa_fogo")],
        ["regiao_uf", "ano"],
        filters={"bioma": "Amazônia", "mes": [8, 9, 10]},
        sets=[["regiao_uf", "ano"], ["regiao_uf"], []],
        grouping_id="nivel",
    )


# ------------------------------------------------------------- audits


def _audit(name):
    from firecube.plans import audits

    fn = getattr(audits, name)

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(warehouse_for(spark, source_dir))

    job.__name__ = f"{name}_job"
    job.__doc__ = fn.__doc__
    return job


audit_row_counts_job = _audit("audit_row_counts")
audit_schema_job = _audit("audit_schema")
profile_columns_job = _audit("profile_columns")
audit_nulls_job = _audit("audit_nulls")
audit_ranges_job = _audit("audit_ranges")
audit_domain_job = _audit("audit_domain")
audit_row_rules_job = _audit("audit_row_rules")
audit_duplicates_job = _audit("audit_duplicates")
audit_orphans_job = _audit("audit_orphans")
audit_link_attributes_job = _audit("audit_link_attributes")
audit_dependency_job = _audit("audit_dependency")
audit_distinct_coverage_job = _audit("audit_distinct_coverage")
audit_time_span_job = _audit("audit_time_span")
audit_key_order_job = _audit("audit_key_order")
shared_date_keys_job = _audit("shared_date_keys")
dimension_coverage_job = _audit("dimension_coverage")
earliest_fire_timestamps_job = _audit("earliest_fire_timestamps")
repeated_fact_keys_job = _audit("repeated_fact_keys")
missing_dimension_keys_job = _audit("missing_dimension_keys")
repeated_keys_job = _audit("repeated_keys")


def warehouse_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole audit of a fresh build, written as a table and read back."""
    from firecube.plans.audits import warehouse_audit
    from firecube.session import new_work_dir

    target = new_work_dir(spark, "warehouse-audit")
    warehouse_audit(warehouse_for(spark, source_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def temporal_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest gap between consecutive distinct timestamps of each cleaned source."""
    from firecube.plans.audits import temporal_gaps

    return temporal_gaps(clean_fires_job(spark, source_dir), clean_weather_job(spark, source_dir))


def raw_input_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report on the raw inputs before cleaning."""
    from firecube.plans.audits import raw_input_validation

    return raw_input_validation(_raw(spark, source_dir, "fire_detections"),
                                _raw(spark, source_dir, "weather_readings"))


# -------------------------------------------- fire events and fire weather


def weather_before_fire_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fire beside the latest weather reading of its municipality before it."""
    from firecube.plans.prevailing import weather_before_fire

    return weather_before_fire(warehouse_for(spark, source_dir))


def fire_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detections grouped into fire events; the event of each fact row is stored on the way."""
    from firecube.plans.events import detection_events, fire_events
    from firecube.session import written

    return fire_events(written(detection_events(warehouse_for(spark, source_dir)), "fire-events"))


# ------------------------------------------------- build, views, refresh


def _build_spec(source_dir: str, target: str):
    from firecube.plans.schemas import WAREHOUSE_TABLES
    from firecube.sources.spec import BuildSpec

    return BuildSpec.for_folders(source_dir, target, WAREHOUSE_TABLES)


def warehouse_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh into a new folder; returns the seven tables and their row counts."""
    from firecube.plans.warehouse import run_build
    from firecube.session import new_work_dir

    target = new_work_dir(spark, "warehouse-build")
    return run_build(spark, _build_spec(source_dir, target), manifest=f"{target}/_manifest")


def materialize_olap_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the eight OLAP results of a fresh build as catalog tables."""
    from firecube.plans.views import materialize_views
    from firecube.session import new_work_dir

    return materialize_views(spark, warehouse_for(spark, source_dir), new_work_dir(spark, "olap-views"))


def daily_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the warehouse, then refresh the stored OLAP results."""
    from firecube.plans.views import daily_refresh
    from firecube.session import new_work_dir

    target = new_work_dir(spark, "daily-refresh")
    return daily_refresh(spark, _build_spec(source_dir, f"{target}/tables"), f"{target}/views",
                         manifest=f"{target}/tables/_manifest")


# --------------------------------------------------------- incremental


def dim_date_append_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension extended with the timestamps of the later delivery."""
    from firecube.plans.incremental import append_dates

    wh = warehouse_for(spark, source_dir)
    return append_dates(wh.dim_data, clean_fires(_raw(spark, source_dir, "fire_delivery")))


def dim_fire_location_append_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fire location dimension extended with the points of the later delivery."""
    from firecube.plans.incremental import append_points

    wh = warehouse_for(spark, source_dir)
    return append_points(wh.dim_local_queimada, wh.dim_local_clima, _raw(spark, source_dir, "state_directory"),
                         _raw(spark, source_dir, "municipality_directory"),
                         clean_fires(_raw(spark, source_dir, "fire_delivery")))


def fire_fact_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the later delivery into a fresh build and store the merged tables.

    The extended dimensions are written first; the merged fact is then keyed
    against the stored dimensions and written; the stored fact is returned.
    """
    from firecube.plans.incremental import append_dates, append_points, upsert_fire_fact
    from firecube.session import new_work_dir

    target = new_work_dir(spark, "fire-upsert")
    wh = warehouse_for(spark, source_dir)
    delivery = clean_fires(_raw(spark, source_dir, "fire_delivery"))
    append_dates(wh.dim_data, delivery).write.mode("overwrite").parquet(f"{target}/dim_data")
    append_points(wh.dim_local_queimada, wh.dim_local_clima, _raw(spark, source_dir, "state_directory"),
                  _raw(spark, source_dir, "municipality_directory"), delivery
                  ).write.mode("overwrite").parquet(f"{target}/dim_local_queimada")
    merged = upsert_fire_fact(wh.fct_queimada, spark.read.parquet(f"{target}/dim_data"),
                              spark.read.parquet(f"{target}/dim_local_queimada"), wh.dim_horario_queimada, delivery)
    merged.write.mode("overwrite").parquet(f"{target}/fct_queimada")
    return spark.read.parquet(f"{target}/fct_queimada")


def apply_fire_delivery_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the later delivery into the live tables of a fresh build and refresh the eight stored results.

    The merge works on a branch of the session's warehouse, whose own tables stay as built.
    """
    from uuid import uuid4

    from firecube.plans.deliveries import apply_delivery, branch
    from firecube.plans.views import VIEWS
    from firecube.session import new_work_dir

    suffix = f"merged_{uuid4().hex[:12]}"
    return apply_delivery(
        spark, branch(spark, live_names(spark, source_dir), suffix), {v: f"{v}_{suffix}" for v in VIEWS},
        _raw(spark, source_dir, "fire_delivery"), _raw(spark, source_dir, "state_directory"),
        _raw(spark, source_dir, "municipality_directory"), new_work_dir(spark, "fire-delivery"))


def screen_fire_delivery_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold back faulty rows of the later delivery and store the others as a delivery to merge."""
    from firecube.plans.screening import split_delivery
    from firecube.session import new_work_dir

    root = new_work_dir(spark, "screened-delivery")
    return split_delivery(_raw(spark, source_dir, "fire_delivery"), f"{root}/accepted", f"{root}/held_back")


def build_comparison_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare a build that includes the later delivery with the one before it."""
    from firecube.plans.comparison import compare_builds
    from firecube.plans.warehouse import RawSources, build_warehouse
    from firecube.session import new_work_dir

    raw = RawSources.from_folder(spark, source_dir)
    raw.fires = raw.fires.unionByName(_raw(spark, source_dir, "fire_delivery"))
    return compare_builds(spark, warehouse_for(spark, source_dir), build_warehouse(spark, raw), new_work_dir(spark, "differing-rows"))


# ------------------------------------------------------------ streaming


def _stream_source(source_dir: str, name: str) -> str:
    # The file source watches a folder or a glob; the glob picks this table's files.
    return f"{source_dir.rstrip('/')}/{name}.parquet*"


def stream_fire_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the detections into the deduplicated detection table."""
    from firecube.session import new_work_dir
    from firecube.streaming.ingest import fire_ingest, fire_table

    work = new_work_dir(spark, "stream-fires")
    fire_ingest(spark, _stream_source(source_dir, "fire_detections"), f"{work}/table", f"{work}/checkpoint")
    return fire_table(spark, f"{work}/table")


def stream_weather_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the readings into the deduplicated reading table."""
    from firecube.session import new_work_dir
    from firecube.streaming.ingest import weather_ingest, weather_table

    work = new_work_dir(spark, "stream-weather")
    weather_ingest(spark, _stream_source(source_dir, "weather_readings"), f"{work}/table", f"{work}/checkpoint")
    return weather_table(spark, f"{work}/table")


def stream_daily_fire_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running fire counts and fire power per state and day over the detection stream."""
    from firecube.session import new_work_dir
    from firecube.streaming.ingest import daily_fire_counts, daily_table

    work = new_work_dir(spark, "stream-daily")
    daily_fire_counts(spark, _stream_source(source_dir, "fire_detections"), f"{work}/table", f"{work}/checkpoint")
    return daily_table(spark, f"{work}/table")


# ---------------------------------------------------------- maintenance


def table_rewrite_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the fire fact compactly (zstd, at most 1 M rows per file) and put it in place of the old one."""
    from firecube.plans.maintenance import publish, rewrite_table
    from firecube.session import new_work_dir

    location = new_work_dir(spark, "fct-queimada-compact")
    rewrite_table(warehouse_for(spark, source_dir).fct_queimada, location, compression="zstd",
                  max_records_per_file=1_000_000)
    return publish(spark, live_names(spark, source_dir)["fct_queimada"], location, analyze=True)


def warehouse_maintenance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite all seven tables in place, lay out the facts by date and location, and refresh statistics."""
    from firecube.plans.maintenance import maintain_tables
    from firecube.session import new_work_dir

    return maintain_tables(spark, live_names(spark, source_dir), new_work_dir(spark, "maintained"),
                           {"fct_queimada": ["id_data", "id_local"], "fct_clima": ["id_data", "id_local"]})


def table_cluster_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both facts laid out on a curve over date and location keys; returns the clustered fire fact."""
    from firecube.plans.maintenance import cluster_table
    from firecube.session import new_work_dir

    wh = warehouse_for(spark, source_dir)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    root = new_work_dir(spark, "clustered")
    cluster_table(wh.fct_queimada, f"{root}/fct_queimada", ["id_data", "id_local"], parts,
                  bloom_filter_columns=["id_local"], interleave=True)
    cluster_table(wh.fct_clima, f"{root}/fct_clima", ["id_data", "id_local"], parts,
                  bloom_filter_columns=["id_local"], interleave=True)
    return spark.read.parquet(f"{root}/fct_queimada")


def table_analyze_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column statistics of the seven tables, also stored in the catalog for the planner."""
    from firecube.plans.maintenance import analyze_tables, column_statistics

    analyze_tables(spark, live_names(spark, source_dir).values())
    wh = warehouse_for(spark, source_dir)
    out = None
    for t, df in wh.tables().items():
        part = column_statistics(t, df)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- misc


def load_municipality_directory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The municipality directory conformed to code and name."""
    from firecube.plans.directories import conform_municipalities

    return conform_municipalities(_raw(spark, source_dir, "municipality_directory"))


def approx_distinct_locations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct fire points per state, for sizing the location dimension."""
    from firecube.plans.sizing import approx_distinct_points

    return approx_distinct_points(clean_fires_job(spark, source_dir))


def approx_duplicate_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate share of detections whose time-place key repeats."""
    from firecube.plans.sizing import approx_duplicate_share

    return approx_duplicate_share(clean_fires_job(spark, source_dir))
