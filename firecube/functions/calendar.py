"""Calendar attributes of a timestamp, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Southern-hemisphere seasons by (month, day), both ends included:
# 1 = 21 Dec - 19 Mar, 2 = 20 Mar - 20 Jun, 3 = 21 Jun - 21 Sep, 4 = 22 Sep - 20 Dec.
# Each bound is 100 * month + day of the first day of a season.
AUTUMN_START = 320
WINTER_START = 621
SPRING_START = 922
SUMMER_START = 1221


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season(ts: str | Column) -> Column:
    """Season number 1-4 of a timestamp (southern hemisphere)."""
    ts = _col(ts)
    md = F.month(ts) * 100 + F.dayofmonth(ts)
    return (
        F.when(md.isNull(), F.lit(None))
        .when((md >= SUMMER_START) | (md < AUTUMN_START), F.lit(1))
        .when(md < WINTER_START, F.lit(2))
        .when(md < SPRING_START, F.lit(3))
        .otherwise(F.lit(4))
        .cast("int")
    )


def semester(month: Column) -> Column:
    """1 for January to June, 2 for July to December."""
    return F.when(month <= 6, F.lit(1)).when(month.isNotNull(), F.lit(2)).cast("int")


def iso_weekday(ts: str | Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def calendar_columns(ts: str | Column) -> dict[str, Column]:
    """The calendar attributes of the date dimension, keyed by output name.

    ``semana_ano`` is the ISO-8601 week shown beside the calendar year, so
    2023-01-01 is week 52 of 2023.
    """
    ts = _col(ts)
    weekday = iso_weekday(ts)
    return {
        "dia": F.dayofmonth(ts).cast("int"),
        "mes": F.month(ts).cast("int"),
        "ano": F.year(ts).cast("int"),
        "semestre": semester(F.month(ts)),
        "trimestre": F.quarter(ts).cast("int"),
        "dia_semana": weekday,
        "dia_ano": F.dayofyear(ts).cast("int"),
        "is_weekend": weekday >= 6,
        "semana_ano": F.weekofyear(ts).cast("int"),
        "estacao": season(ts),
    }


def hour_start(ts: Column) -> Column:
    """The full hour of a zone-less timestamp, whatever the session's zone."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.extract(F.lit("SECOND"), ts))


def whole_days(first: Column, last: Column) -> Column:
    """Whole days between two zone-less timestamps."""
    return F.extract(F.lit("DAY"), last - first).cast("bigint")


def whole_seconds(first: Column, last: Column) -> Column:
    """Whole seconds between two zone-less timestamps."""
    gap = last - first
    part = lambda unit: F.extract(F.lit(unit), gap).cast("bigint")
    return ((part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")) * 60 + part("SECOND")
