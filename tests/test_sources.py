"""Job specs, readers and the municipality directory text format."""

from __future__ import annotations

import os

import pytest

from firecube.plans.directories import conform_municipalities, read_municipality_csv
from firecube.plans.schemas import WAREHOUSE_TABLES
from firecube.sources.readers import open_warehouse_table
from firecube.sources.spec import BuildSpec, SpecError


def _spec(**over):
    d = {
        "sources": {r: {"format": "parquet", "location": f"/in/{r}"} for r in
                    ("fires", "weather", "states", "municipalities")},
        "sinks": {t: {"format": "parquet", "location": f"/out/{t}"} for t in WAREHOUSE_TABLES},
    }
    d.update(over)
    return d


def test_spec_accepts_a_complete_mapping():
    spec = BuildSpec.from_dict(_spec(), WAREHOUSE_TABLES)
    assert spec.sinks["fct_clima"].mode == "overwrite"


@pytest.mark.parametrize("breakage", [
    lambda d: d["sources"].pop("weather"),
    lambda d: d["sources"]["fires"].pop("location"),
    lambda d: d["sources"]["fires"].update(format="excel"),
    lambda d: d["sinks"].pop("dim_data"),
    lambda d: d["sinks"]["dim_data"].update(mode="append"),
    lambda d: d["sinks"]["dim_data"].update(location=7),
    lambda d: d["sources"]["states"].update(options={"header": ["true"]}),
    lambda d: d.update(shuffle_partitions="256"),
])
def test_spec_rejects_missing_or_mistyped_fields(breakage):
    d = _spec()
    breakage(d)
    with pytest.raises(SpecError):
        BuildSpec.from_dict(d, WAREHOUSE_TABLES)


def test_boolean_options_become_lowercase_text():
    d = _spec()
    d["sources"]["fires"]["options"] = {"mergeSchema": True}
    assert BuildSpec.from_dict(d, WAREHOUSE_TABLES).sources["fires"].options == {"mergeSchema": "true"}


def test_latin1_directory_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "municipios.csv")
    # Made-up directory lines, in the export's encoding and separator.
    text = ("CÓDIGO DO MUNICÍPIO - IBGE;MUNICÍPIO - IBGE\n"
            "1100015;Alta Floresta D'Oeste\n1100015;Alta Floresta D'Oeste\n1200013;São João  \n")
    with open(path, "wb") as fh:
        fh.write(text.encode("latin-1"))
    rows = conform_municipalities(read_municipality_csv(spark, path)).collect()
    assert [(r.id_municipio, r.nome_municipio) for r in rows] == [
        (1100015, "Alta Floresta D'Oeste"), (1100015, "Alta Floresta D'Oeste"), (1200013, "São João  ")]


def test_missing_table_raises(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        open_warehouse_table(spark, "dim_nothing", [scratch_dir])


def test_table_found_under_alias_and_suffix(spark, scratch_dir):
    spark.range(3).write.parquet(os.path.join(scratch_dir, "dim_horarios.parquet"))
    df = open_warehouse_table(spark, "dim_horario_queimada", [os.path.join(scratch_dir, "draft"), scratch_dir],
                              aliases={"dim_horario_queimada": ["dim_horarios"]})
    assert df.count() == 3


def test_create_tables_once_with_declared_types(spark, scratch_dir):
    from firecube.plans.maintenance import create_tables
    from firecube.plans.schemas import WAREHOUSE_SCHEMAS

    names = create_tables(spark, WAREHOUSE_SCHEMAS, scratch_dir, database="empty_wh")
    assert len(names) == 7
    for name, schema in WAREHOUSE_SCHEMAS.items():
        t = spark.table(f"empty_wh.{name}")
        assert [(f.name, f.dataType) for f in t.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
        assert t.count() == 0
    spark.createDataFrame([(5, 5)], WAREHOUSE_SCHEMAS["dim_horario_clima"]).write.insertInto("empty_wh.dim_horario_clima")
    create_tables(spark, WAREHOUSE_SCHEMAS, scratch_dir, database="empty_wh")
    assert spark.table("empty_wh.dim_horario_clima").count() == 1


def test_sort_rows_null_placement(spark):
    from firecube.operators.ordering import sort_rows, top_n

    df = spark.createDataFrame([(1.0,), (None,), (3.0,), (2.0,)], "v double")
    assert [r.v for r in sort_rows(df, [("v", "desc", "nulls_first")]).collect()] == [None, 3.0, 2.0, 1.0]
    assert [r.v for r in sort_rows(df, [("v", "desc")]).collect()] == [3.0, 2.0, 1.0, None]
    assert [r.v for r in top_n(df, 2, ["v"]).collect()] == [None, 1.0]


def test_bucketed_tables_join_without_shuffle(spark, scratch_dir):
    from firecube.plans.maintenance import bucket_table

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(2000).selectExpr("CAST(id % 97 AS INT) AS id_local", "id AS v")
        dims = spark.range(97).selectExpr("CAST(id AS INT) AS id_local", "CAST(id * 2 AS INT) AS w")
        f = bucket_table(spark, facts, "bucket_facts", os.path.join(scratch_dir, "bf"), 8, ["id_local"], ["id_local"])
        d = bucket_table(spark, dims, "bucket_dims", os.path.join(scratch_dir, "bd"), 8, ["id_local"], ["id_local"])
        joined = f.join(d, "id_local")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert joined.count() == 2000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_key_set_operations(spark):
    from firecube.operators.setops import intersect_share, key_except, key_intersect

    a = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "k int")
    b = spark.createDataFrame([(2,), (3,), (4,), (None,)], "k int")
    assert sorted(r.k for r in key_intersect(a, b, ["k"]).collect()) == [2, 3]
    assert sorted(r.k for r in key_except(a, b, ["k"]).collect()) == [1]
    s = intersect_share(a, b, "k").collect()[0]
    assert (s.n_a, s.n_b, s.n_shared) == (3, 3, 2) and abs(s.share_of_a - 2 / 3) < 1e-12


def test_build_into_bucketed_catalog_tables(spark, sf0001, scratch_dir):
    from firecube.plans import olap
    from firecube.plans.warehouse import Warehouse, run_build

    spark.sql("CREATE DATABASE IF NOT EXISTS bucketed_wh")
    base = BuildSpec.for_folders(sf0001, os.path.join(scratch_dir, "unused"), WAREHOUSE_TABLES)
    sinks = {}
    for t in WAREHOUSE_TABLES:
        opts = {"path": os.path.join(scratch_dir, t)}
        if t in ("fct_queimada", "dim_local_queimada"):
            opts.update(bucket_by="id_local", buckets="8")
        sinks[t] = {"format": "table", "location": f"bucketed_wh.{t}", "options": opts}
    d = {"sources": {r: {"format": s.format, "location": s.location} for r, s in base.sources.items()},
         "sinks": sinks}
    manifest = {r.table_name: r.row_count for r in run_build(spark, BuildSpec.from_dict(d, WAREHOUSE_TABLES)).collect()}
    wh = Warehouse.from_tables({t: spark.table(f"bucketed_wh.{t}") for t in WAREHOUSE_TABLES})
    assert manifest["fct_queimada"] == wh.fct_queimada.count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = olap.drill_down_fire_counts(wh)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    join_inputs = [line for line in plan.splitlines() if "Exchange hashpartitioning(id_local" in line]
    assert not join_inputs


def test_command_line_build_and_audit(spark, sf0001, scratch_dir, capsys):
    import json

    from firecube.__main__ import main

    names = {"fires": "fire_detections", "weather": "weather_readings", "states": "state_directory",
             "municipalities": "municipality_directory"}
    spec = {
        "sources": {r: {"format": "parquet", "location": os.path.join(sf0001, f"{n}.parquet")} for r, n in names.items()},
        "sinks": {t: {"format": "parquet", "location": os.path.join(scratch_dir, "wh", t)} for t in WAREHOUSE_TABLES},
    }
    path = os.path.join(scratch_dir, "build.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(spec, fh)
    main(["build", "--spec", path, "--manifest", os.path.join(scratch_dir, "wh", "_manifest")])
    assert "fct_queimada" in capsys.readouterr().out
    main(["audit", "--root", os.path.join(scratch_dir, "wh"), "--out", os.path.join(scratch_dir, "report")])
    report = spark.read.parquet(os.path.join(scratch_dir, "report"))
    assert report.where("check_name = 'row_count' AND table_name = 'dim_horario_queimada'").first().passed
