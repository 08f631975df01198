"""Deliveries merged into live tables: later ones build on earlier ones, repeats change nothing, failures leave the old tables."""

from __future__ import annotations

import math
import uuid

import pytest

from firecube.plans import deliveries
from firecube.plans.deliveries import apply_delivery, branch
from firecube.plans.schemas import RAW_FIRES
from firecube.plans.views import VIEWS
from firecube.plans.warehouse import Warehouse, live_names, warehouse_for
from firecube.session import new_work_dir
from tests.compare import assert_same_rows
from tests.literal import MUNICIPALITIES, STATES, at, fire, raw_sources


@pytest.fixture()
def live(spark, sf0001):
    suffix = uuid.uuid4().hex
    return branch(spark, live_names(spark, sf0001), suffix), {v: f"{v}_{suffix}" for v in VIEWS}


def merge(spark, live, fires):
    raw = raw_sources(spark, [], [], STATES, MUNICIPALITIES)
    report = apply_delivery(spark, *live, spark.createDataFrame(fires, RAW_FIRES), raw.states, raw.municipalities,
                            new_work_dir(spark, "test-delivery"))
    return {r.table_name: (r.row_count, r.n_added, r.n_changed) for r in report.collect()}


def contents(spark, names):
    return {t: spark.table(n).collect() for t, n in names.items()}


def same(a, b):
    return sorted(map(str, a)) == sorted(map(str, b))


def test_deliveries_build_on_each_other(spark, sf0001, live):
    tables, views = live
    before = {t: df.count() for t, df in warehouse_for(spark, sf0001).tables().items()}
    new = at(2031, 5, 1, 10, 0)
    # A point without a municipality code has no location key; its triple is found again all the same.
    first = merge(spark, live, [fire(new, frp=5.0), fire(new, code="NA", frp=1.0)])
    assert first["dim_data"] == (before["dim_data"] + 1, 1, 0)
    assert first["dim_local_queimada"][1:] == (2, 0) and first["fct_queimada"][1:] == (2, 0)
    assert all(first[t] == (before[t], 0, 0) for t in ("dim_horario_clima", "dim_horario_queimada", "dim_local_clima", "fct_clima"))
    second = merge(spark, live, [fire(new, frp=7.0), fire(at(2031, 5, 2, 10, 0), frp=5.0)])
    assert second["dim_data"][1:] == (1, 0) and second["dim_local_queimada"][1:] == (0, 0) and second["fct_queimada"][1:] == (1, 1)
    stored = contents(spark, tables | views)
    again = merge(spark, live, [fire(new, frp=7.0), fire(at(2031, 5, 2, 10, 0), frp=5.0)])
    assert all(again[t][1:] == (0, 0) for t in tables) and all(again[v][1:] == (None, None) for v in views)
    assert all(same(rows, stored[t]) for t, rows in contents(spark, tables | views).items())
    after = Warehouse.from_tables({t: spark.table(n) for t, n in tables.items()})
    for view, query in VIEWS.items():
        assert_same_rows(*([tuple(r) for r in df.collect()] for df in (spark.table(views[view]), query(after))), view)
    assert {t: df.count() for t, df in warehouse_for(spark, sf0001).tables().items()} == before
    rows = spark.sql(f"DESCRIBE EXTENDED {tables['fct_queimada']}").where("col_name = 'Statistics'").first().data_type
    assert f"{second['fct_queimada'][0]} rows" in rows


@pytest.mark.parametrize("fails_at", [1, 2, 7])
def test_a_failed_merge_leaves_the_old_tables(spark, live, monkeypatch, fails_at):
    tables, views = live
    merge(spark, live, [fire(at(2031, 5, 1, 10, 0))])
    before, publish, calls = contents(spark, tables | views), deliveries.publish, []

    def failing(*args, **kwargs):
        calls.append(args)
        if len(calls) == fails_at + 1:
            raise OSError("storage is gone")
        return publish(*args, **kwargs)

    monkeypatch.setattr(deliveries, "publish", failing)
    with pytest.raises(OSError):
        merge(spark, live, [fire(at(2031, 6, 1, 10, 0), lat=-11.0)])
    assert all(same(rows, before[t]) for t, rows in contents(spark, tables | views).items())


def test_results_follow_corrections_from_sums(spark, sf0001, live):
    tables, views = live
    t = at(2031, 5, 1, 12, 0)
    # A wrong power is corrected, one that is not a number too; a group is new, and a value disappears.
    merge(spark, live, [fire(t, frp=5e3), fire(t, lat=-12.0, frp=math.nan, risk=0.9), fire(t, lat=-13.0, bioma="Pampa", risk=0.1)])
    for fires in ([fire(t, frp=5.0), fire(t, lat=-12.0, frp=2.0, risk=0.9)], [fire(t, lat=-13.0, bioma="Pampa", risk=None)]):
        merge(spark, live, fires)
        after = Warehouse.from_tables({t: spark.table(n) for t, n in tables.items()})
        for view, query in VIEWS.items():
            assert_same_rows(*([tuple(r) for r in df.collect()] for df in (spark.table(views[view]), query(after))), view)
            assert spark.table(views[view]).dtypes == query(after).dtypes


def test_results_share_one_lookup_of_the_fires(spark, live, monkeypatch):
    calls, described = [], deliveries.described_fires
    monkeypatch.setattr(deliveries, "described_fires", lambda *args: calls.append(args) or described(*args))
    merge(spark, live, [fire(at(2031, 5, 1, 10, 0))])
    assert len(calls) == 1
