"""Fire events against a plain search over all pairs, long chains included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from firecube.operators.graph import connected_components
from firecube.plans import jobs
from firecube.plans.events import cell_events, cell_of, detection_events, fire_events
from firecube.plans.warehouse import build_warehouse, warehouse_for
from tests.compare import assert_same_rows
from tests.literal import at, fire, raw_sources


def groups(nodes, linked):
    """The smallest member of each node's group, by visiting everything reachable."""
    root = {}
    for start in sorted(nodes):
        todo = [] if start in root else [start]
        while todo:
            a = todo.pop()
            if a not in root:
                root[a] = start
                todo += linked(a)
    return root


def test_components_of_chains_stars_and_cycles(spark):
    rnd = random.Random(5)
    edges = [(i, i + 1) for i in range(1000)] + [(5000, 5000 + i) for i in range(1, 300)] + [(7000 + i, 7000 + (i + 1) % 50) for i in range(50)]
    edges += [(rnd.randrange(10_000, 10_400), rnd.randrange(10_000, 10_400)) for _ in range(250)] + [(3, 3), (9999, 9999)]
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, []).append(b)
            near.setdefault(b, []).append(a)
    rnd.shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint").repartition(4)).collect()
    assert len(got) == len(near) and dict(map(tuple, got)) == groups(near, near.get)


def test_cells_equal_brute_force(spark):
    rnd = random.Random(6)
    cells = {(19_000 + rnd.randrange(80), rnd.randrange(-270, -240), rnd.randrange(-2570, -2540)) for _ in range(1500)}
    # A chain over 1,000 places and 2,000 days, far from the rest.
    cells |= {(10_000 + 2 * k, -100 + k, 300 + k) for k in range(1000)}
    spread = [(d, i, j) for d in range(-2, 3) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    want = groups(cells, lambda c: [n for s in spread if (n := (c[0] + s[0], c[1] + s[1], c[2] + s[2])) in cells])
    assert len(set(want.values())) > 20
    table = spark.createDataFrame([(*c, *want[c]) for c in cells], "d int, i int, j int, d0 int, i0 int, j0 int")

    def number(d, i, j):
        return cell_of(F.date_from_unix_date(F.col(d)), (F.col(i) + 0.5) / 50, (F.col(j) + 0.5) / 50)

    numbered = table.select(number("d", "i", "j").alias("cell"), number("d0", "i0", "j0").alias("event"))
    assert dict(map(tuple, cell_events(numbered.select("cell")).collect())) == dict(map(tuple, numbered.collect()))


def test_events_of_literal_detections(spark):
    fires = [fire(at(2023, 12, 30, 23, 0), lat=-10.001, lon=-50.0, frp=1.0), fire(at(2024, 1, 1, 1, 0), lat=-10.021, lon=-49.999, frp=2.0),
             fire(at(2024, 1, 1, 2, 0), lat=-10.021, lon=-49.999, frp=None, code="NA"),        # no municipality: no place key
             fire(at(2024, 1, 4, 1, 0), lat=-10.021, lon=-49.999, frp=None),                   # three days later
             fire(at(2024, 1, 1, 1, 0), lat=-10.001, lon=-50.0, frp=4.0, code="1200013", uf="BQ"),
             fire(at(2024, 1, 1, 1, 0), lat=100.0), fire(None)]
    wh = build_warehouse(spark, raw_sources(spark, fires, []))
    rows = [tuple(r) for r in fire_events(detection_events(wh)).orderBy("inicio").collect()]
    first, second = at(2023, 12, 30).date(), at(2024, 1, 4).date()
    assert rows == [(first, -501, -2500, at(2024, 1, 1).date(), 2, 2, 3, 7.0), (second, -502, -2500, second, 1, 1, 1, None)]
    empty = build_warehouse(spark, raw_sources(spark, [], []))
    assert fire_events(detection_events(empty)).count() == 0


def test_events_hold_every_located_fire_once(spark, sf0001):
    wh = warehouse_for(spark, sf0001)
    placed = wh.fct_queimada.join(wh.dim_data, "id_data").join(wh.dim_local_queimada, "id_local").where("abs(latitude) <= 90 and abs(longitude) <= 180")
    events = jobs.fire_events_job(spark, sf0001)
    total = events.agg(F.sum("count_focus"), F.sum("potencia_total")).collect()
    assert_same_rows([tuple(total[0])], [tuple(placed.agg(F.count(F.lit(1)), F.sum("potencia_radiativa_fogo")).first())])
    assert events.select("inicio", "celula_i", "celula_j").distinct().count() == events.count()


def test_fires_are_located_once(spark, sf0001):
    found = detection_events(warehouse_for(spark, sf0001))
    assert not any("dim_local_queimada" in f or "fct_queimada" in f for f in found.inputFiles())
