"""Calendar, season and text expressions on literal rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from firecube.functions.calendar import calendar_columns, season
from firecube.functions.text import label_concat, parse_int_code


def _ts(spark, values):
    schema = T.StructType([T.StructField("ts", T.TimestampNTZType())])
    return spark.createDataFrame([(v,) for v in values], schema)


def test_season_bounds(spark):
    days = [(3, 19, 1), (3, 20, 2), (6, 20, 2), (6, 21, 3), (9, 21, 3), (9, 22, 4), (12, 20, 4), (12, 21, 1),
            (1, 1, 1)]
    df = _ts(spark, [dt.datetime(2021, m, d, 12) for m, d, _ in days])
    got = [r[0] for r in df.select(season("ts")).collect()]
    assert got == [s for _, _, s in days]


def test_calendar_edges(spark):
    df = _ts(spark, [dt.datetime(2020, 2, 29), dt.datetime(2020, 12, 31), dt.datetime(2023, 1, 1), None])
    cal = calendar_columns("ts")
    rows = df.select(*[v.alias(k) for k, v in cal.items()]).collect()
    leap, last, sunday, empty = rows
    assert (leap.dia, leap.mes, leap.dia_ano) == (29, 2, 60)
    assert (last.dia_ano, last.semana_ano, last.trimestre, last.semestre) == (366, 53, 4, 2)
    assert (sunday.dia_semana, sunday.is_weekend, sunday.semana_ano, sunday.ano) == (7, True, 52, 2023)
    assert all(v is None for v in empty.asDict().values())


def test_parse_int_code(spark):
    # Made-up municipality codes, including unreadable ones.
    texts = [" 1234567", "1234567 ", "", "NA", "-", "12a4", "1.6", None, "+12", "-5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_int_code("t")).collect()]
    assert got == [1234567, 1234567, None, None, None, None, None, None, 12, -5]


def test_label_concat_null(spark):
    df = spark.createDataFrame([("Ana", "AX"), (None, "AX"), ("Ana", None)], "a string, b string")
    got = [r[0] for r in df.select(label_concat("a", "b")).collect()]
    assert got == ["Ana/AX", None, None]


def test_no_python_udf_in_calendar_plan(spark):
    df = _ts(spark, [dt.datetime(2021, 1, 1)]).select(*calendar_columns("ts").values(), F.lit(1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
