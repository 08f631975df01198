"""Dimensions and facts built from literal raw rows."""

from __future__ import annotations

from pyspark.sql import types as T

from firecube.plans.facts import fact_fire
from firecube.plans.warehouse import build_warehouse
from tests.literal import at, fire, raw_sources, reading


def test_fact_looks_keys_up_in_the_given_dimensions(spark):
    # One fire at 12:30 and one-row dimensions with keys 100, 200 and 300.
    raw = raw_sources(spark, [fire(at(2023, 1, 1, 12, 30), rain=10.0)], [])
    dates = spark.createDataFrame([(100, at(2023, 1, 1, 12, 30))], "id_data int, date_time_iso timestamp_ntz")
    points = spark.createDataFrame([(200, 1100015, "AX", -10.0, -50.0, "Cerrado")],
                                   "id_local int, id_municipio int, sigla_uf string, latitude double, "
                                   "longitude double, bioma string")
    minutes = spark.createDataFrame([(300, 12, 30)], "id_horario int, hora int, minuto int")
    rows = fact_fire(raw.clean_fires(), dates, points, minutes).collect()
    assert [(r.id_data, r.id_local, r.id_horario, r.precipitacao) for r in rows] == [(100, 200, 300, 10.0)]


def test_build_on_literal_rows(spark):
    t1, t2 = at(2023, 1, 1, 12, 0), at(2023, 6, 21, 12, 0)
    fires = [
        fire(t1, frp=30.0), fire(t1, frp=10.0, sat="S2"), fire(t1, frp=None, sat="S3"),  # same key, three rows
        fire(t1, bioma="Pampa"),                        # same point in another biome
        fire(t1, lat=None),                             # NULL latitude: NULL location key
        fire(t1, uf="ZZ"),                              # state missing from the directory
        fire(None),                                     # no timestamp
        fire(t1, bioma=None),                           # dropped by cleaning
    ]
    weather = [reading(t2), reading(t2), reading(t2, uf="BQ"), reading(t2, code="1200013", uf="BQ"),
               reading(t1, temp=25.0), reading(t1, temp=21.0)]
    wh = build_warehouse(spark, raw_sources(spark, fires, weather), partitions=3)

    dates = wh.dim_data.orderBy("id_data").collect()
    assert [(r.id_data, r.date_time_iso, r.estacao, r.semestre) for r in dates] == [(0, t1, 1, 1), (1, t2, 3, 1)]

    places = wh.dim_local_clima.orderBy("id_local").collect()
    assert [(r.id_local, r.id_municipio, r.sigla_uf, r.nome_municipio, r.nome_uf) for r in places] == [
        (0, 1100015, "AX", "Vila Um", "Estado A"), (1, 1100015, "BQ", "Vila Um", "Estado B"),
        (2, 1200013, "BQ", "Vila Dois ", "Estado B")]

    points = wh.dim_local_queimada.orderBy("id_local").collect()
    assert [(r.id_local, r.sigla_uf, r.latitude, r.bioma, r.id_local_clima) for r in points] == [
        (0, "AX", None, "Cerrado", 0), (1, "AX", -10.0, "Cerrado", 0), (2, "AX", -10.0, "Pampa", 0),
        (3, "ZZ", -10.0, "Cerrado", None)]
    assert points[3].nome_uf is None and points[3].regiao_uf is None

    facts = {(r.id_data, r.id_local, r.id_horario): r for r in wh.fct_queimada.collect()}
    assert len(facts) == 5
    assert facts[(0, 1, 720)].potencia_radiativa_fogo == 10.0   # first by measures, NULLs last
    assert (0, None, 720) in facts and (None, 1, None) in facts

    readings = {(r.id_data, r.id_local, r.id_horario): r.temperatura for r in wh.fct_clima.collect()}
    assert readings == {(1, 0, 12): 20.0, (1, 1, 12): 20.0, (1, 2, 12): 20.0, (0, 0, 12): 21.0}


def test_facts_without_time_or_place_collapse_to_one_row_per_key_triple(spark):
    t = at(2023, 1, 1, 12, 0)
    fires = [fire(t, lat=None, rain=3.0), fire(t, uf=None, rain=2.0), fire(None, lat=None, rain=5.0),
             fire(None, uf=None, rain=4.0), fire(None, rain=7.0), fire(None, rain=6.0)]
    weather = [reading(t, code="x", temp=22.0), reading(t, code="x", uf="BQ", temp=21.0),
               reading(None, temp=24.0), reading(None, temp=23.0)]
    wh = build_warehouse(spark, raw_sources(spark, fires, weather))
    found = sorted((r.id_data is None, r.id_local is None, r.precipitacao) for r in wh.fct_queimada.collect())
    assert found == [(False, True, 2.0), (True, False, 6.0), (True, True, 4.0)]
    found = sorted((r.id_data is None, r.id_local is None, r.temperatura) for r in wh.fct_clima.collect())
    assert found == [(False, True, 21.0), (True, False, 23.0)]


def test_rebuild_gives_identical_tables(spark):
    t1 = at(2023, 3, 20, 5, 7)
    fires = [fire(t1, lat=-10.0 - i / 10, code=str(1100015 + i % 3)) for i in range(40)]
    weather = [reading(t1)]
    a = build_warehouse(spark, raw_sources(spark, fires, weather), partitions=2)
    b = build_warehouse(spark, raw_sources(spark, fires, weather), partitions=5)
    for name, df in a.tables().items():
        other = b.tables()[name]
        assert df.exceptAll(other).count() == 0 and other.exceptAll(df).count() == 0, name


def test_empty_inputs_build_empty_tables(spark):
    wh = build_warehouse(spark, raw_sources(spark, [], []))
    assert wh.dim_data.count() == 0 and wh.fct_queimada.count() == 0
    assert wh.dim_horario_queimada.count() == 1440
    assert isinstance(wh.fct_clima.schema["vento_direcao"].dataType, T.DoubleType)
