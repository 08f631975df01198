"""Physical plans: no Python UDFs, no single-task windows over large inputs,
no broadcast of the fire location dimension, pushdown into the scans."""

from __future__ import annotations

from firecube.plans import jobs, olap
from firecube.plans.warehouse import warehouse_for


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_queries_have_no_python_and_prune_columns(spark, sf001):
    wh = warehouse_for(spark, sf001)
    for q in (olap.cube_fire_risk, olap.drill_across_hourly, olap.measure_correlation, olap.wind_direction_stats):
        plan = _plan(q(wh))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    plan = _plan(olap.slice_september_rain(wh))
    assert "PushedFilters: [IsNotNull(mes), EqualTo(mes,9)" in plan


def test_fact_build_never_broadcasts_fire_locations(spark, sf001):
    from firecube.plans.facts import keyed_fires

    wh = warehouse_for(spark, sf001)
    df = keyed_fires(jobs.clean_fires_job(spark, sf001), wh.dim_data, wh.dim_local_queimada, wh.dim_horario_queimada)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    hinted = [line for line in plan.splitlines() if "broadcast" in line.lower()]
    assert all("id_local" not in line for line in hinted)


def test_dense_keys_window_only_over_partition_counts(spark, sf001):
    wh = warehouse_for(spark, sf001)
    plan = wh.dim_local_queimada._jdf.queryExecution().analyzed().toString()
    assert "Window" not in plan   # the stored dimension is read back as a plain scan
    from pyspark.sql import functions as F

    from firecube.operators.keys import dense_keys

    keyed = dense_keys(wh.dim_local_queimada.select("id_municipio", "latitude").distinct(),
                       ["id_municipio", "latitude"], "k", partitions=4)
    windows = [line for line in _plan(keyed).splitlines() if "Window" in line]
    assert windows and all("_part" in line for line in windows)
    assert keyed.agg(F.max("k")).first()[0] == keyed.count() - 1


def test_facts_shuffle_their_rows_once_per_large_lookup(spark, sf0001):
    from firecube.plans.facts import fact_fire, fact_weather

    wh = warehouse_for(spark, sf0001)
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # By timestamp and by place, on the side of the rows and on that of the dimension.
        for build, clean, places, times in ((fact_fire, jobs.clean_fires_job, wh.dim_local_queimada, wh.dim_horario_queimada),
                                            (fact_weather, jobs.clean_weather_job, wh.dim_local_clima, wh.dim_horario_clima)):
            assert _plan(build(clean(spark, sf0001), wh.dim_data, places, times)).count("Exchange hashpartitioning") == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def test_air_quality_drops_other_regions_before_dates_are_looked_up(spark, sf0001):
    plan = olap.dice_air_quality(warehouse_for(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert len(joins) == 2 and "id_data" in joins[0] and "id_local" in joins[1]   # the innermost comes last


def test_fires_move_by_timestamp_with_the_key_of_their_point(spark, sf0001):
    from firecube.plans.facts import fact_fire

    wh = warehouse_for(spark, sf0001)
    df = fact_fire(jobs.clean_fires_job(spark, sf0001), wh.dim_data, wh.dim_local_queimada, wh.dim_horario_queimada)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RepartitionByExpression")
    assert "latitude" not in above and "latitude" in below
