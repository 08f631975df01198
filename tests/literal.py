"""Small literal raw tables (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from firecube.plans.schemas import RAW_FIRES, RAW_MUNICIPALITIES, RAW_STATES, RAW_WEATHER
from firecube.plans.warehouse import RawSources


def fire(ts, uf="AX", code="1100015", lat=-10.0, lon=-50.0, bioma="Cerrado", dry=3.0, rain=0.0, risk=0.5,
         frp=10.0, sat="S1"):
    return (ts.year if ts else None, ts.month if ts else None, ts, bioma, uf, code, lat, lon, sat, dry, rain, risk,
            frp)


def reading(ts, uf="AX", code="1100015", temp=20.0, hum=50.0, wdir=90, pm25=5.0, rain=1.0, co=100.0, o3=20.0):
    return (ts.year if ts else None, uf, code, ts, co, 1.0, o3, pm25, 0.5, rain, temp, hum, wdir, 2.0)


STATES = [(11, "AX", "Estado A", "Norte"), (12, "BQ", "Estado B", "Sudeste"), (13, "CJ", "Estado C", "Norte")]
MUNICIPALITIES = [(1100015, "Vila Um"), (1100015, "Vila Um"), (1200013, "Vila Dois "), (1300011, "Vila Um")]


def raw_sources(spark, fires, weather, states=STATES, municipalities=MUNICIPALITIES) -> RawSources:
    return RawSources(
        spark.createDataFrame(fires, RAW_FIRES),
        spark.createDataFrame(weather, RAW_WEATHER),
        spark.createDataFrame(states, RAW_STATES),
        spark.createDataFrame(municipalities, RAW_MUNICIPALITIES),
    )


def at(*args):
    return dt.datetime(*args)
