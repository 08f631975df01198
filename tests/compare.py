"""Multiset comparison of query results with a float tolerance."""

from __future__ import annotations

import datetime
import math

import duckdb

RAW_TABLES = ["fire_detections", "weather_readings", "state_directory", "municipality_directory", "fire_delivery"]


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return (2, "nan")
        return (3, f"{float(v):.6e}" if isinstance(v, float) else f"{v:020d}")
    if isinstance(v, (datetime.datetime, datetime.date)):
        return (4, v.isoformat())
    return (5, str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = "") -> None:
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    exact = [i for i, v in enumerate(got[0]) if not isinstance(v, float)] if got else []

    def sort_key(row):
        return tuple(_key(row[i]) for i in exact) + tuple(_key(v) for v in row)

    gs = sorted(got, key=sort_key)
    ws = sorted(want, key=sort_key)
    for g, w in zip(gs, ws):
        assert len(g) == len(w), f"{label}: width {len(g)} vs {len(w)}"
        assert all(_close(a, b) for a, b in zip(g, w)), f"{label}: {g} != {w}"
