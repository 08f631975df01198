"""The forecast of fires on the sample tables and on literal rows."""

from __future__ import annotations

import pytest

from firecube.plans import trends
from firecube.plans.warehouse import build_warehouse, warehouse_for
from tests.literal import at, fire, raw_sources, reading


def test_forecast_beats_last_year(spark, sf001):
    wh = warehouse_for(spark, sf001)
    rows = trends.fire_forecast(wh).collect()
    counts = {(r.id_municipio, r.m): r.n for r in trends.monthly_fires(wh).collect()}
    assert len(rows) % 12 == 0 and all(r.previsao >= 0 for r in rows)
    ours = sum((r.previsao - r.count_focus) ** 2 for r in rows)
    last = sum((counts.get((r.id_municipio, r.ano * 12 + r.mes - 13), 0) - r.count_focus) ** 2 for r in rows)
    assert ours <= 0.9 * last


def test_forecast_reads_earlier_months_only(spark):
    old = [fire(at(y, 8, 1, 12, 0)) for y in (2019, 2020, 2021)]
    late = [fire(at(2022, 8, d, 12, 0)) for d in range(1, 9)]
    weather = [reading(at(2022, 8, 1, 12, 0))]
    got = []
    for fires in (old + late, old + late[-1:]):
        wh = build_warehouse(spark, raw_sources(spark, fires, weather))
        got.append({(r.ano, r.mes): (r.count_focus, r.previsao) for r in trends.fire_forecast(wh).collect()})
    assert len(got[0]) == 12 and got[0][2022, 8][0] == 8 and got[1][2022, 8][0] == 1
    assert {k: v[1] for k, v in got[0].items()} == {k: v[1] for k, v in got[1].items()}
    assert got[0][2022, 8][1] == pytest.approx(1.0) and got[0][2022, 3][1] == 0
    ahead = {(r.ano, r.mes) for r in trends.next_year_forecast(wh).collect()}
    assert min(ahead) == (2022, 9) and max(ahead) == (2023, 8)


@pytest.mark.parametrize("query, reads", [
    # Monthly counts are written once, so the plan that reads them several times holds no fact.
    (trends.fire_forecast, 0),
    (trends.long_term_trends, 0),
    (trends.fire_air_quality_impact, 1),
])
def test_fires_meet_their_dimensions_once(spark, sf0001, query, reads):
    plan = query(warehouse_for(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(".fct_queimada_") == reads
