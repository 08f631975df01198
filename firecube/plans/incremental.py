"""Incremental loads: a later fire delivery merged into a finished build.

Existing dimension keys never change: new timestamps and new points are
numbered above the current maximum, in natural order.  The fact merge keys
the delivery against the extended dimensions and replaces stored rows that
share a key triple (NULL equal to NULL), so applying the same delivery
twice gives the same fact as applying it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecube.operators.joins import anti_join
from firecube.operators.keys import append_keys
from firecube.plans.dimensions import date_attributes, fire_location_attributes
from firecube.plans.facts import FACT_KEYS, fact_fire
from firecube.plans.schemas import DIM_DATA, DIM_LOCAL_QUEIMADA, FCT_QUEIMADA, FIRE_POINT, FIRE_POINT_ORDER


def append_dates(dim_data: DataFrame, delivery_clean: DataFrame) -> DataFrame:
    """``dim_data`` plus one row per unseen non-NULL delivery timestamp."""
    candidates = delivery_clean.select(F.col("data_hora").alias("date_time_iso")).where(
        F.col("date_time_iso").isNotNull()).distinct()
    fresh = append_keys(dim_data, candidates, ["date_time_iso"], "id_data")
    return dim_data.select(*DIM_DATA.fieldNames()).unionByName(date_attributes(fresh))


def append_points(dim_local_queimada: DataFrame, dim_local_clima: DataFrame, states: DataFrame,
                  municipalities: DataFrame, delivery_clean: DataFrame) -> DataFrame:
    """``dim_local_queimada`` plus one row per unseen delivery point."""
    candidates = delivery_clean.select(*FIRE_POINT).distinct()
    fresh = append_keys(dim_local_queimada, candidates, FIRE_POINT_ORDER, "id_local")
    named = fire_location_attributes(fresh, states, municipalities, dim_local_clima)
    return dim_local_queimada.select(*DIM_LOCAL_QUEIMADA.fieldNames()).unionByName(named)


def upsert_fire_fact(fct_queimada: DataFrame, dates: DataFrame, points: DataFrame, dim_minute: DataFrame,
                     delivery_clean: DataFrame) -> DataFrame:
    """The fire fact with the delivery's key triples replaced or added.

    ``dates`` and ``points`` must already hold every delivery member (see
    ``append_dates`` and ``append_points``).
    """
    return replace_rows(fct_queimada, fact_fire(delivery_clean, dates, points, dim_minute))


def replace_rows(fct_queimada: DataFrame, incoming: DataFrame) -> DataFrame:
    """The fire fact with the key triples of ``incoming`` replaced or added."""
    kept = anti_join(fct_queimada, incoming, FACT_KEYS, null_safe=True)
    return kept.select(*FCT_QUEIMADA.fieldNames()).unionByName(incoming.select(*FCT_QUEIMADA.fieldNames()))
