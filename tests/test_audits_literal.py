"""Each audit family finds a planted fault and passes a clean input."""

from __future__ import annotations

import pytest

from firecube.operators import quality as Q
from firecube.plans import audits
from firecube.plans.warehouse import build_warehouse
from tests.literal import at, fire, raw_sources, reading


@pytest.fixture(scope="module")
def wh(spark):
    t = at(2023, 8, 1, 12, 0)
    return build_warehouse(spark, raw_sources(spark, [fire(t), fire(at(2024, 9, 2, 6, 1), uf="BQ")],
                                              [reading(t), reading(at(2022, 1, 1, 0, 0))]))


def _report(df):
    return {(r.table_name, r.check_name, r.column_name): (r.observed, r.passed) for r in df.collect()}


def test_bounds_are_inclusive_and_null_passes(spark):
    df = spark.createDataFrame([(0.0,), (100.0,), (None,), (100.5,), (-0.1,)], "v double")
    rep = _report(Q.TableRules("t", [Q.in_range("v", 0, 100)]).report(df))
    assert rep[("t", "range", "v")] == (2.0, False)
    ok = _report(Q.TableRules("t", [Q.in_range("v", 0, 100)]).report(df.where("v IS NULL OR v BETWEEN 0 AND 100")))
    assert ok[("t", "range", "v")] == (0.0, True)


def test_empty_table_share_is_zero(spark):
    df = spark.createDataFrame([], "v double")
    rep = _report(Q.TableRules("t", [Q.null_share("v", 0.3)]).report(df))
    assert rep[("t", "null_share", "v")] == (0.0, True)


def test_dangling_and_null_keys_reported_apart(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (9,)], "fk int")
    parent = spark.createDataFrame([(1,), (2,), (2,)], "pk int")
    rep = _report(Q.orphans(child, "c", "fk", parent, "pk"))
    assert rep[("c", "dangling_fk", "fk")] == (1.0, False)
    assert rep[("c", "null_fk", "fk")] == (1.0, False)
    bridge = _report(Q.orphans(child, "c", "fk", parent, "pk", nullable=True))
    assert bridge[("c", "null_fk", "fk")] == (1.0, True)


def test_duplicates_null_equal_and_listing(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 3), (2, 3), (2, 3), (4, 4)], "a int, b int")
    rep = _report(Q.duplicates(df, "t", ["a", "b"]))
    assert rep[("t", "duplicates", "a,b")] == (3.0, False)
    listed = sorted((r.a, r.b, r.n) for r in Q.repeated_keys(df, ["a", "b"]).collect())
    assert listed == [(1, None, 2), (2, 3, 3)]
    share = _report(Q.duplicates(df, "t", ["a", "b"], share_limit=0.5))
    assert share[("t", "duplicate_share", "a,b")] == (0.5, True)


def test_dependency_counts_null_as_a_value(spark):
    df = spark.createDataFrame([(1, 10), (1, None), (2, 20), (2, 20), (None, 1), (None, 2)], "a int, b int")
    assert _report(Q.dependency(df, "t", ["a"], ["b"]))[("t", "dependency", "a->b")] == (2.0, False)


def test_key_order_finds_a_swapped_key(spark):
    good = spark.createDataFrame([(0, None), (1, "a"), (2, "b")], "k int, n string")
    bad = spark.createDataFrame([(0, None), (2, "a"), (1, "b"), (-1, "c"), (-1, "d")], "k int, n string")
    g = _report(Q.key_checks(good, "t", "k", ["n"]))
    b = _report(Q.key_checks(bad, "t", "k", ["n"]))
    assert all(passed for _, passed in g.values())
    assert b[("t", "key_negative", "k")] == (2.0, False)
    assert b[("t", "key_duplicate", "k")] == (1.0, False)
    assert b[("t", "key_order", "k")][0] == 4.0


def test_link_disagreement(spark):
    child = spark.createDataFrame([(0, 1, "AX"), (0, 1, "BQ"), (None, 5, "CJ"), (1, None, "AX")],
                                  "link int, id_municipio int, sigla_uf string")
    parent = spark.createDataFrame([(0, 1, "AX"), (1, 2, "AX")], "id int, id_municipio int, sigla_uf string")
    rep = _report(Q.link_agrees(child, "c", "link", parent, "id", ["id_municipio", "sigla_uf"]))
    assert rep[("c", "link_agrees", "id_municipio,sigla_uf")] == (2.0, False)


def test_warehouse_audit_gates_on_schema(spark, wh):
    tables = wh.tables()
    tables["fct_clima"] = tables["fct_clima"].drop("so2_ugm3")
    tables["dim_data"] = tables["dim_data"].withColumn("dia", tables["dim_data"]["dia"].cast("bigint"))
    rep = _report(audits.warehouse_audit(tables))
    assert rep[("fct_clima", "schema", "*")] == (1.0, False)
    assert rep[("dim_data", "schema", "*")] == (1.0, False)
    assert not [k for k in rep if k[0] in ("fct_clima", "dim_data") and k[1] != "schema"]
    assert ("fct_queimada", "not_null", "id_data") in rep
    # The fire fact's own reference to the date dimension still runs.
    assert rep[("fct_queimada", "dangling_fk", "id_data")] == (0.0, True)


def test_clean_build_passes_structural_rules(spark, wh):
    rep = _report(audits.warehouse_audit(wh))
    structural = {"duplicates", "dangling_fk", "key_order", "key_duplicate", "key_negative", "link_agrees",
                  "dependency", "required_values"}
    assert all(passed for (t, c, _), (_, passed) in rep.items() if c in structural)


def test_time_span_of_empty_table(spark):
    empty = spark.createDataFrame([], "date_time_iso timestamp_ntz")
    row = audits.audit_time_span({"dim_data": empty}).collect()[0]
    assert row.first_ts is None and row.span_days is None and row.passed is False


def test_repeated_keys_of_every_table_are_listed(spark):
    from firecube.plans.audits import repeated_keys

    wh = build_warehouse(spark, raw_sources(spark, [fire(at(2023, 1, 1, 12, 0)), fire(None)], [reading(at(2023, 1, 1, 12, 0))]))
    assert repeated_keys(wh).count() == 0
    twice = {name: df.unionByName(df) for name, df in wh.tables().items()}
    rows = {(r.table_name, r.column_name, r.key_value): r.n for r in repeated_keys(twice).collect()}
    assert {t for t, _, _ in rows} == set(twice) and set(rows.values()) == {2}
    assert ("fct_queimada", "id_data,id_local,id_horario", "NULL,0,NULL") in rows
    assert ("dim_local_clima", "id_municipio,sigla_uf", "1100015,AX") in rows
