"""The two facts: keys looked up in the dimensions given, one row per key triple.

Lookups are left joins with plain equality, so a NULL natural key part gives
a NULL surrogate key.  Rows sharing a key triple (NULL equal to NULL)
collapse to the first by the measures in schema order, ascending, NULLs
last.  They collapse by timestamp and place, before the lookup of the date: one
shuffle by timestamp serves both, and the keys need none of their own.  Fires
find the key of their place first, so that shuffle moves one number in place of
a point's five columns.  The fire location dimension is nearly as large as its
fact; Spark decides by size which dimensions it broadcasts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecube.operators.dedupe import dedupe_by_key
from firecube.operators.joins import key_lookup, null_spread
from firecube.plans.schemas import (
    FCT_CLIMA,
    FCT_QUEIMADA,
    FIRE_MEASURES,
    FIRE_POINT,
    WEATHER_MEASURES,
    WEATHER_PLACE,
)

FACT_KEYS = ["id_data", "id_local", "id_horario"]


SPREAD = "_spread"


def first_per_time_and_place(rows: DataFrame, place: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """The first row by ``measures`` of each timestamp and place, laid out for the lookup of the timestamp.

    A place with a NULL part has no key, so all such places count as one.
    Rows without a timestamp are spread by their place, in column ``SPREAD``.
    """
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in place])
    rows = rows.select("data_hora", *[F.when(whole, F.col(c)).alias(c) for c in place], *measures)
    dealt = rows.withColumn(SPREAD, null_spread(["data_hora"], place)).repartition("data_hora", SPREAD)
    return dedupe_by_key(dealt, ["data_hora", SPREAD, *place], measures)


def _date_keys(rows: DataFrame, dates: DataFrame) -> DataFrame:
    return key_lookup(rows, dates, {"date_time_iso": "data_hora"}, "id_data", spread=SPREAD if SPREAD in rows.columns else None)


def placed_fires(fires: DataFrame, points: DataFrame) -> DataFrame:
    """Detections with the key of their point in place of its columns."""
    rows = fires.select("data_hora", *FIRE_POINT, *FIRE_MEASURES)
    # Coordinates first, since they differ most and rows are sorted by the first key.
    rows = key_lookup(rows, points, {c: c for c in reversed(FIRE_POINT)}, "id_local")
    return rows.select("data_hora", "id_local", *FIRE_MEASURES)


def _timed_fires(placed: DataFrame, dates: DataFrame, minutes: DataFrame) -> DataFrame:
    rows = key_lookup(
        _date_keys(placed, dates), minutes,
        {"hora": F.hour("data_hora"), "minuto": F.minute("data_hora")},
        "id_horario", known_small=True,
    )
    return rows.select(*FACT_KEYS, *FIRE_MEASURES)


def keyed_fires(fires: DataFrame, dates: DataFrame, points: DataFrame, minutes: DataFrame) -> DataFrame:
    """Detections with their three surrogate keys."""
    return _timed_fires(placed_fires(fires, points), dates, minutes)


def fact_fire(fires: DataFrame, dates: DataFrame, points: DataFrame, minutes: DataFrame) -> DataFrame:
    """Fire fact: one row per (date, point, minute) key triple, four measures.

    The dimensions must hold every timestamp and point of the detections.
    """
    first = first_per_time_and_place(placed_fires(fires, points), ["id_local"], FIRE_MEASURES)
    return _timed_fires(first, dates, minutes).select(*FCT_QUEIMADA.fieldNames())


def keyed_weather(weather: DataFrame, dates: DataFrame, places: DataFrame, hours: DataFrame) -> DataFrame:
    """Readings with their three surrogate keys."""
    rows = _date_keys(weather, dates)
    rows = key_lookup(rows, hours, {"hora": F.hour("data_hora")}, "id_horario", known_small=True)
    rows = key_lookup(rows, places, {c: c for c in WEATHER_PLACE}, "id_local")
    return rows.select(*FACT_KEYS, *WEATHER_MEASURES)


def fact_weather(weather: DataFrame, dates: DataFrame, places: DataFrame, hours: DataFrame) -> DataFrame:
    """Weather fact: one row per (date, place, hour) key triple, ten measures.

    The dimensions must hold every timestamp and place of the readings.
    """
    typed = weather.select(
        "data_hora", *WEATHER_PLACE,
        *[F.col(m).cast("double").alias(m) for m in WEATHER_MEASURES],
    )
    first = first_per_time_and_place(typed, WEATHER_PLACE, WEATHER_MEASURES)
    return keyed_weather(first, dates, places, hours).select(*FCT_CLIMA.fieldNames())
