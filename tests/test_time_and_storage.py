"""Zone-independent time arithmetic, rebuilds after changed inputs, and storage details, on made-up rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from firecube.functions.calendar import hour_start, whole_days, whole_seconds
from firecube.operators.aggregates import circular_stats
from firecube.plans import olap
from firecube.plans.directories import MUNICIPALITY_CODE_HEADER, MUNICIPALITY_NAME_HEADER
from firecube.plans.sizing import approx_distinct_points
from firecube.plans.warehouse import RawSources, build_warehouse, finished_tables, run_build, warehouse_root
from firecube.plans.schemas import WAREHOUSE_TABLES
from firecube.sources.sinks import write_parquet
from firecube.sources.spec import BuildSpec
from tests.literal import at, fire, raw_sources, reading


@pytest.fixture(params=["UTC", "America/Sao_Paulo"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_zone_less_arithmetic_ignores_clock_changes(spark, zone):
    df = spark.sql("""SELECT timestamp_ntz'2017-10-15 00:30:15.5' a, timestamp_ntz'2017-05-01 00:00:00' b,
                      timestamp_ntz'2017-11-01 00:00:00' c, timestamp_ntz'2017-10-14 23:00:00' d,
                      timestamp_ntz'2017-10-15 01:30:00' e""")
    row = df.select(hour_start(F.col("a")).cast("string"), whole_days(F.col("b"), F.col("c")),
                    whole_seconds(F.col("d"), F.col("e"))).first()
    assert tuple(row) == ("2017-10-15 00:00:00", 184, 9000)


def test_null_group_keeps_its_mode(spark):
    df = spark.createDataFrame([(None, 10), (None, 10), (None, 20), ("a", 5)], "g string, v int")
    assert {r.g: r.direcao_moda for r in circular_stats(df, ["g"], "v").collect()} == {None: 10.0, "a": 5.0}


def test_overwrite_drops_partitions_that_are_gone(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_parquet(spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string"), path, partition_by=["p"])
    write_parquet(spark.createDataFrame([(3, "b")], "v int, p string"), path, partition_by=["p"])
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, "b")]


def test_fire_counts_per_municipality_and_state(spark):
    fires = [fire(at(2023, 8, 1, 12, 0)), fire(at(2023, 8, 1, 13, 0)),
             fire(at(2023, 8, 1, 12, 0), uf="CJ", code="1300011"), fire(at(2023, 8, 2, 12, 0), code="1100999")]
    wh = build_warehouse(spark, raw_sources(spark, fires, [reading(at(2023, 8, 1, 12, 0))]))
    assert {tuple(r) for r in olap.drill_down_fire_counts(wh).collect()} == {
        ("Estado A", "Vila Um", 2, 3), ("Estado A", None, 1, 3), ("Estado C", "Vila Um", 1, 1)}


def test_distinct_points_are_exact_for_small_groups(spark):
    fires = raw_sources(spark, [fire(at(2023, 8, 1, 12, 0), lat=-10.0 - i / 1000) for i in range(900)] * 2, []).clean_fires()
    assert [tuple(r) for r in approx_distinct_points(fires).collect()] == [("AX", 900.0, 1800)]


def _folder(raw: RawSources, root: str, fires) -> str:
    for name, df in {"fire_detections": fires, "weather_readings": raw.weather, "state_directory": raw.states,
                     "municipality_directory": raw.municipalities}.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def test_changed_source_rebuilds_the_warehouse(spark, scratch_dir):
    one = raw_sources(spark, [fire(at(2023, 8, 1, 12, 0))], [reading(at(2023, 8, 1, 12, 0))])
    folder = _folder(one, scratch_dir, one.fires)
    first = warehouse_root(spark, folder)
    assert warehouse_root(spark, folder) == first
    _folder(one, scratch_dir, raw_sources(spark, [fire(at(2023, 8, d, 12, 0)) for d in range(1, 9)], []).fires)
    second = warehouse_root(spark, folder)
    assert spark.read.parquet(f"{first}/fct_queimada").count() == 1
    assert spark.read.parquet(f"{second}/fct_queimada").count() == 8


def test_finished_build_is_not_resumed_and_text_directory_is_accepted(spark, scratch_dir):
    raw = raw_sources(spark, [fire(at(2023, 8, 1, 12, 0))], [reading(at(2023, 8, 1, 12, 0))])
    folder = _folder(raw, os.path.join(scratch_dir, "in"), raw.fires)
    text = os.path.join(scratch_dir, "municipios.csv")
    with open(text, "w", encoding="ISO-8859-1") as f:
        f.write(f"{MUNICIPALITY_CODE_HEADER};{MUNICIPALITY_NAME_HEADER}\n1100015;Vila Um\n")
    spec = BuildSpec.for_folders(folder, os.path.join(scratch_dir, "out"), WAREHOUSE_TABLES)
    role = next(r for r, s in spec.sources.items() if "municipality" in s.location)
    source = spec.sources[role]
    spec.sources[role] = type(source)(format="csv", location=text, options={"sep": ";", "encoding": "ISO-8859-1"})
    manifest = os.path.join(scratch_dir, "manifest")
    run_build(spark, spec, manifest=manifest)
    assert finished_tables(spark, manifest) == (None, {})
    names = spark.read.parquet(spec.sinks["dim_local_clima"].location)
    assert [r.nome_municipio for r in names.collect()] == ["Vila Um"]
