"""Cleaning rules on literal raw rows."""

from __future__ import annotations

import datetime as dt

from firecube.plans.cleaning import clean_fires, clean_weather
from firecube.plans.schemas import RAW_FIRES, RAW_WEATHER

T0 = dt.datetime(2023, 1, 1, 12, 30)


def fire_row(**kw):
    base = dict(ano=2023, mes=1, data_hora=T0, bioma="Cerrado", sigla_uf="AX", id_municipio="1100015",
                latitude=-10.0, longitude=-50.0, satelite="S1", dias_sem_chuva=3.0, precipitacao=0.0,
                risco_fogo=0.5, potencia_radiativa_fogo=10.0)
    base.update(kw)
    return tuple(base[f.name] for f in RAW_FIRES.fields)


def weather_row(**kw):
    base = dict(ano=2023, sigla_uf="AX", id_municipio="1100015", data_hora=T0, co_ppb=1.0, no2_ppb=1.0,
                o3_ppb=1.0, pm25_ugm3=1.0, so2_ugm3=1.0, precipitacao_dia=1.0, temperatura=20.0,
                umidade_relativa=101.0, vento_direcao=90, vento_velocidade=1.0)
    base.update(kw)
    return tuple(base[f.name] for f in RAW_WEATHER.fields)


def test_fire_sentinels_only_in_two_columns(spark):
    raw = spark.createDataFrame([
        fire_row(dias_sem_chuva=-999.0, risco_fogo=-999.0, precipitacao=-999.0, potencia_radiativa_fogo=-999.0),
        fire_row(dias_sem_chuva=2.7), fire_row(dias_sem_chuva=-2.7),
        fire_row(id_municipio=" 12a4"), fire_row(bioma=None), fire_row(),
    ], RAW_FIRES)
    rows = clean_fires(raw).collect()
    assert len(rows) == 5
    s = rows[0]
    assert (s.dias_sem_chuva, s.risco_fogo, s.precipitacao, s.potencia_radiativa_fogo) == (None, None, -999.0, -999.0)
    assert [rows[1].dias_sem_chuva, rows[2].dias_sem_chuva] == [2, -2]
    assert rows[3].id_municipio is None
    assert rows[4].id_municipio == 1100015


def test_fire_repeats_stay(spark):
    raw = spark.createDataFrame([fire_row(), fire_row()], RAW_FIRES)
    assert clean_fires(raw).count() == 2


def test_weather_filter_and_codes(spark):
    raw = spark.createDataFrame([
        weather_row(), weather_row(sigla_uf=None), weather_row(id_municipio=None), weather_row(id_municipio="NA"),
    ], RAW_WEATHER)
    rows = clean_weather(raw).collect()
    assert len(rows) == 2
    assert [r.id_municipio for r in rows] == [1100015, None]
    assert rows[0].umidade_relativa == 101.0
