"""Dense surrogate keys and appends."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import Window
from pyspark.sql import functions as F

from firecube.operators.keys import append_keys, dense_keys


def _members(spark, n=500, seed=7):
    rnd = random.Random(seed)
    rows = set()
    while len(rows) < n:
        rows.add((rnd.choice([None, *range(30)]), rnd.choice([None, "AX", "BQ", "CJ"]), rnd.random()))
    rows = list(rows)
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "a int, b string, c double")


def test_keys_equal_global_row_number(spark):
    df = _members(spark).repartition(5)
    order = ["a", "b", "c"]
    want = {
        (r.a, r.b, r.c): r.k
        for r in df.withColumn("k", F.row_number().over(
            Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])) - 1).collect()
    }
    for parts in (None, 1, 3, 8):
        got = {(r.a, r.b, r.c): r.id for r in dense_keys(df, order, "id", partitions=parts).collect()}
        assert got == want


def test_keys_are_dense_and_ints(spark):
    out = dense_keys(_members(spark, 200), ["a", "b", "c"], "id", partitions=4)
    assert dict(out.dtypes)["id"] == "int"
    assert sorted(r.id for r in out.collect()) == list(range(200))


def test_append_to_empty_dimension_starts_at_zero(spark):
    empty = spark.createDataFrame([], "id int, a int")
    new = spark.createDataFrame([(5,), (3,)], "a int")
    got = sorted((r.a, r.id) for r in append_keys(empty, new, ["a"], "id").collect())
    assert got == [(3, 0), (5, 1)]


def test_append_keeps_old_keys_and_matches_null(spark):
    existing = spark.createDataFrame([(0, None), (1, 4), (2, 9)], "id int, a int")
    new = spark.createDataFrame([(None,), (4,), (7,), (1,)], "a int")
    got = sorted((r.a, r.id) for r in append_keys(existing, new, ["a"], "id").collect())
    assert got == [(1, 3), (7, 4)]


def test_append_nothing_new(spark):
    existing = spark.createDataFrame([(0, 1)], "id int, a int")
    assert append_keys(existing, existing.select("a"), ["a"], "id").count() == 0


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)),
                                 st.one_of(st.none(), st.sampled_from(["a", "b", "ç"]))), max_size=40),
       parts=st.integers(1, 6))
def test_keys_property(spark, values, parts):
    members = sorted(set(values), key=lambda r: ((r[0] is not None, r[0] or 0), (r[1] is not None, r[1] or "")))
    df = spark.createDataFrame(list(reversed(members)), "a int, b string")
    got = sorted((r.id, r.a, r.b) for r in dense_keys(df, ["a", "b"], "id", partitions=parts).collect())
    assert got == [(i, a, b) for i, (a, b) in enumerate(members)]
