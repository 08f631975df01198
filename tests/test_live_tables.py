"""Maintenance replaces the tables that queries read."""

from __future__ import annotations

from firecube.plans import jobs
from firecube.plans.warehouse import live_names, warehouse_for


def test_queries_read_the_maintained_tables(spark, sf0001):
    before = {t: df.count() for t, df in warehouse_for(spark, sf0001).tables().items()}
    old = warehouse_for(spark, sf0001).fct_queimada
    cube = sorted(map(str, jobs.cube_fire_risk_job(spark, sf0001).select("ano", "bioma", "nome_uf").collect()))
    for _ in range(2):
        report = {r.table_name: r for r in jobs.warehouse_maintenance_job(spark, sf0001).collect()}
        assert {t: r.row_count for t, r in report.items()} == before and all(r.n_files >= 1 for r in report.values())
    new = warehouse_for(spark, sf0001).fct_queimada
    assert not set(old.inputFiles()) & set(new.inputFiles())
    assert new.schema == old.schema and new.exceptAll(old).count() == 0 and old.exceptAll(new).count() == 0
    assert sorted(map(str, jobs.cube_fire_risk_job(spark, sf0001).select("ano", "bioma", "nome_uf").collect())) == cube
    stats = spark.sql(f"DESCRIBE EXTENDED {live_names(spark, sf0001)['fct_queimada']}").where("col_name = 'Statistics'").first()
    assert f"{before['fct_queimada']} rows" in stats.data_type
    rewritten = jobs.table_rewrite_job(spark, sf0001)
    assert set(rewritten.inputFiles()) == set(warehouse_for(spark, sf0001).fct_queimada.inputFiles())
