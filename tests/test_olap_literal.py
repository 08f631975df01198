"""OLAP queries and statistics on literal rows."""

from __future__ import annotations

import numpy as np
import pytest

from firecube.operators.aggregates import circular_stats, pearson
from firecube.plans import olap
from firecube.plans.warehouse import build_warehouse
from tests.literal import at, fire, raw_sources, reading


@pytest.fixture(scope="module")
def wh(spark):
    t_noon, t_1223, t_1423 = at(2023, 8, 1, 12, 0), at(2023, 8, 1, 12, 23), at(2023, 8, 1, 14, 23)
    fires = [
        fire(t_1223, risk=0.2), fire(t_1423, risk=0.4),
        fire(t_noon, uf="ZZ", risk=0.6),                 # unknown state: NULL name beside subtotals
        fire(t_noon, uf="CJ", code="1300011", risk=None),
    ]
    weather = [reading(t_noon, rain=None), reading(at(2023, 8, 1, 18, 0), rain=None),
               reading(t_noon, uf="CJ", code="1300011"), reading(at(2023, 1, 5, 0, 0), uf="BQ", code="1200013")]
    return build_warehouse(spark, raw_sources(spark, fires, weather))


def test_cube_has_no_grand_total_and_keeps_null_state(spark, wh):
    rows = olap.cube_fire_risk(wh).collect()
    assert all(r.ano == 2023 for r in rows)
    by_set = [(r.bioma, r.nome_uf) for r in rows]
    assert by_set.count((None, None)) == 2                 # (ano) subtotal and (ano, NULL state)
    top = [r for r in rows if r.bioma is None and r.nome_uf is None]
    assert sorted(round(r.media_risco_fogo, 6) for r in top) == [0.4, 0.6]


def test_rollup_keeps_all_null_groups(spark, wh):
    rows = olap.rollup_precipitation(wh).collect()
    ax = [r for r in rows if r.nome_uf == "Estado A" and r.mes == 8]
    assert len(ax) == 1 and ax[0].media_precipitacao is None
    assert sum(1 for r in rows if r.ano is None) == 1


def test_hourly_drill_across_keeps_reading_hours_only(spark, wh):
    rows = olap.drill_across_hourly(wh).collect()
    # 12:23 joins the noon reading; 14:23 has no reading hour; the unknown
    # state has no weather location.
    assert sorted((r.hora, r.nome_municipio, r.count_focus) for r in rows) == [
        (12, "Vila Um/AX", 1), (12, "Vila Um/CJ", 1)]


def test_same_hour_weather_needs_the_same_date(spark, wh):
    rows = olap.same_hour_weather(wh).collect()
    assert sorted((r.count_focus, r.temperatura) for r in rows) == [(1, 20.0), (1, 20.0)]


def test_circular_mean_and_mode(spark):
    df = spark.createDataFrame([("a", 350.0), ("a", 10.0), ("b", 90.0), ("b", 270.0), ("c", 0.0), ("c", 360.0),
                                ("c", 360.0), ("d", None)], "g string, v double")
    got = {r.g: (r.n, r.direcao_circular, r.direcao_moda) for r in circular_stats(df, ["g"], "v").collect()}
    assert got["a"][0] == 2 and got["a"][1] == pytest.approx(0.0, abs=1e-9) and got["a"][2] == 10.0
    assert got["b"][1] is None and got["b"][2] == 90.0
    assert got["c"][2] == 360.0
    assert "d" not in got


def test_pearson_guards(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, 1.0)], "x double, y double")
    r = pearson(df, "x", "y").collect()[0]
    assert r.n == 3 and r.correlacao is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert pearson(one, "x", "y").collect()[0].correlacao is None
    xs, ys = [1.0, 2.0, 3.0, 7.0], [2.0, 4.0, 6.5, 3.0]
    line = spark.createDataFrame(list(zip(xs, ys)), "x double, y double")
    want = float(np.corrcoef(xs, ys)[0, 1])
    assert pearson(line, "x", "y").collect()[0].correlacao == pytest.approx(want, rel=1e-9)


def test_generic_request_rollup(spark, wh):
    from firecube.operators.aggregates import count_rows

    out = olap.olap_query(wh, "fire", [count_rows("n")], ["regiao_uf"], filters={"mes": 8},
                          sets=[["regiao_uf"], []]).collect()
    got = sorted((r.regiao_uf or "", r.n) for r in out)
    assert got == [("", 1), ("", 4), ("Norte", 3)]


def test_grouped_pearson_equals_row_wise(spark):
    from firecube.operators.aggregates import group_moments, pearson_of_groups

    rng = np.random.default_rng(3)
    keys = rng.integers(0, 6, 200)
    xs = rng.normal(30, 10, 200)
    ys = {k: float(v) for k, v in enumerate(rng.normal(60, 15, 6))}
    rows = [(int(k), float(x)) for k, x in zip(keys, xs)]
    fires = spark.createDataFrame(rows + [(0, None)], "k int, x double")
    readings = spark.createDataFrame(list(ys.items()), "k int, y double")
    groups = group_moments(fires, ["k"], "x").join(readings, "k")
    got = pearson_of_groups(groups, "y").collect()[0]
    want = float(np.corrcoef([x for _, x in rows], [ys[k] for k, _ in rows])[0, 1])
    assert got.n == 200 and got.correlacao == pytest.approx(want, rel=1e-9)
    constant = spark.createDataFrame([(k, 1.5) for k in range(6)], "k int, x double")
    g2 = group_moments(constant, ["k"], "x").join(readings, "k")
    assert pearson_of_groups(g2, "y").collect()[0].correlacao is None


def test_generic_drill_down_levels(spark):
    from firecube.operators.aggregates import count_rows
    from firecube.plans.olap import drill_down

    df = spark.createDataFrame([(2020, "A", "x"), (2020, "A", "y"), (2020, "B", None), (2021, "A", "x")],
                               "ano int, uf string, mun string")
    rows = sorted((r.nivel, r.ano, r.uf or "", r.mun or "", r.n) for r in
                  drill_down(df, ["uf", "mun"], ["ano"], [count_rows("n")]).collect())
    assert rows == [(1, 2020, "A", "", 2), (1, 2020, "B", "", 1), (1, 2021, "A", "", 1),
                    (2, 2020, "A", "x", 1), (2, 2020, "A", "y", 1), (2, 2020, "B", "", 1), (2, 2021, "A", "x", 1)]
