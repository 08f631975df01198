"""Queries without reference SQL, checked against brute-force versions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from firecube.plans import jobs, olap
from firecube.plans.maintenance import column_statistics
from firecube.plans.schemas import FIRE_POINT
from firecube.plans.warehouse import warehouse_for


def test_approx_distinct_points_within_error(spark, sf001):
    got = {r.sigla_uf: (r.n_pontos, r.n_linhas) for r in jobs.approx_distinct_locations_job(spark, sf001).collect()}
    clean = jobs.clean_fires_job(spark, sf001)
    exact = {r.sigla_uf: (r.d, r.n) for r in clean.groupBy("sigla_uf").agg(
        F.count_distinct(F.struct(*FIRE_POINT)).alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    assert got.keys() == exact.keys()
    for uf, (est, rows) in got.items():
        d, n = exact[uf]
        assert rows == n
        if d < 1000:
            assert est == d, uf
        else:
            assert abs(est - d) <= 0.05 * d, uf


def test_approx_duplicate_share_within_error(spark, sf001):
    row = jobs.approx_duplicate_share_job(spark, sf001).collect()[0]
    clean = jobs.clean_fires_job(spark, sf001)
    n = clean.count()
    key = ["data_hora", "id_municipio", "sigla_uf", "latitude", "longitude", "bioma"]
    d = clean.select(F.struct(*key).alias("k")).distinct().count()
    share = 1 - d / n
    assert row.n_linhas == n
    assert abs(row.partilha_repetida - share) <= max(0.15 * share, 0.001)


def test_month_state_matrix_is_the_transpose(spark, sf001):
    wide = {r.nome_uf: r for r in jobs.pivot_wide_state_month_job(spark, sf001).collect()}
    tall = {r.mes: r.asDict() for r in jobs.pivot_wide_month_state_job(spark, sf001).collect()}
    for uf, r in wide.items():
        col = uf if uf is not None else "uf_desconhecida"
        for m in range(1, 13):
            a, b = r[f"mes_{m:02d}"], tall.get(m, {}).get(col)
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9), (uf, m)


def test_generic_request_equals_direct_grouping(spark, sf001):
    wh = warehouse_for(spark, sf001)
    got = {(r.regiao_uf, r.ano, r.nivel): r.n_focos for r in jobs.olap_query_job(spark, sf001).collect()}
    f = (wh.fct_queimada.join(wh.dim_local_queimada, "id_local").join(wh.dim_data, "id_data")
         .where((F.col("bioma") == "Amazônia") & F.col("mes").isin(8, 9, 10)))
    fine = {(r.regiao_uf, r.ano, 0): r.n for r in f.groupBy("regiao_uf", "ano").agg(F.count(F.lit(1)).alias("n")).collect()}
    region = {(r.regiao_uf, None, 1): r.n for r in f.groupBy("regiao_uf").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = {(None, None, 3): f.count()}
    assert got == {**fine, **region, **total}


def test_column_statistics_brute_force(spark):
    df = spark.createDataFrame([(1, "b", True), (1, None, False), (None, "a", None), (3, "b", True)],
                               "x int, s string, f boolean")
    got = {r.column_name: r for r in column_statistics("t", df).collect()}
    assert (got["x"].row_count, got["x"].null_count, got["x"].distinct_count, got["x"].min_text,
            got["x"].max_text) == (4, 1, 2, "1", "3")
    assert (got["s"].distinct_count, got["s"].min_text, got["s"].max_text) == (2, "a", "b")
    assert (got["f"].min_text, got["f"].max_text, got["f"].null_count) == ("false", "true", 1)


def test_schema_audit_flags_a_changed_type(spark, sf001):
    from firecube.plans.audits import audit_schema

    tables = warehouse_for(spark, sf001).tables()
    tables["dim_horario_clima"] = tables["dim_horario_clima"].withColumn("hora", F.col("hora").cast("bigint"))
    rows = {(r.table_name, r.column_name): r for r in audit_schema(tables).collect()}
    bad = rows[("dim_horario_clima", "hora")]
    assert (bad.expected_type, bad.observed_type, bad.passed) == ("int", "bigint", False)
    assert all(r.passed for k, r in rows.items() if k[0] != "dim_horario_clima" or k[1] != "hora")


def test_table_analyze_stores_planner_statistics(spark, sf001):
    rows = jobs.table_analyze_job(spark, sf001).collect()
    assert {r.table_name for r in rows} == set(warehouse_for(spark, sf001).tables())
    stored = [t for t in spark.catalog.listTables() if t.name.startswith("fct_queimada_")]
    assert stored
    desc = spark.sql(f"DESCRIBE EXTENDED {stored[0].name} id_data").collect()
    assert any(r[0] == "distinct_count" for r in desc)


def test_stored_views_are_replaced_on_rerun(spark, sf001):
    first = {r.view_name: r.row_count for r in jobs.materialize_olap_views_job(spark, sf001).collect()}
    again = {r.view_name: r.row_count for r in jobs.materialize_olap_views_job(spark, sf001).collect()}
    assert first == again
    assert spark.table("cube_bioma_risco_fogo_mat").count() == first["cube_bioma_risco_fogo_mat"]
    assert olap.cube_fire_risk(warehouse_for(spark, sf001)).count() == first["cube_bioma_risco_fogo_mat"]


def test_clustered_layout_prunes_date_ranges(spark, sf001, scratch_dir):
    import os

    from firecube.plans.maintenance import cluster_table

    fact = warehouse_for(spark, sf001).fct_queimada
    target = os.path.join(scratch_dir, "clustered")
    cluster_table(fact, target, ["id_data", "id_local"], 8, bloom_filter_columns=["id_local"])
    stored = spark.read.parquet(target)
    assert stored.exceptAll(fact).count() == 0 and fact.exceptAll(stored).count() == 0
    bounds = stored.groupBy(F.input_file_name().alias("f")).agg(F.min("id_data").alias("lo"),
                                                                F.max("id_data").alias("hi")).collect()
    spans = sorted((r.lo, r.hi) for r in bounds if r.lo is not None)
    # Files cover consecutive date-key ranges (a boundary key may sit in two
    # neighbouring files), so a date range touches few files.
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_failed_build_keeps_previous_views(spark, sf001, scratch_dir):
    import os

    import pytest

    from firecube.plans.schemas import WAREHOUSE_TABLES
    from firecube.plans.views import daily_refresh
    from firecube.sources.spec import BuildSpec, SourceSpec
    from firecube.sources.validate import SchemaMismatch

    jobs.materialize_olap_views_job(spark, sf001)
    before = spark.table("drill_across_horario_mat").count()
    spec = BuildSpec.for_folders(sf001, os.path.join(scratch_dir, "tables"), WAREHOUSE_TABLES)
    broken = BuildSpec({**spec.sources, "fires": SourceSpec("parquet", os.path.join(sf001, "state_directory.parquet"))},
                       spec.sinks)
    with pytest.raises(SchemaMismatch):
        daily_refresh(spark, broken, os.path.join(scratch_dir, "views"))
    assert spark.table("drill_across_horario_mat").count() == before
    assert not os.path.exists(os.path.join(scratch_dir, "tables", "dim_data"))
