"""The weather that prevailed when each fire was detected.

For every municipality and day the readings of the day and the last one before
it are brought together first; a fire then finds its day by equality and picks
the latest reading up to its own minute.  Readings of a day are few, days are
ordered per municipality, and fires only meet their day, so no municipality's
fires are gathered or compared with all of its readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firecube.functions.calendar import whole_seconds
from firecube.operators.joins import star_join
from firecube.plans.facts import FACT_KEYS
from firecube.plans.warehouse import Warehouse

WEATHER = ["temperatura", "umidade_relativa", "vento_velocidade", "vento_direcao", "precipitacao_dia"]


def readings_by_day(readings: DataFrame, days: DataFrame) -> DataFrame:
    """For each place and day of ``days`` (place, day): the day's ``readings`` in time order and ``before``, the last earlier one.

    ``readings`` has place, at (time) and any measures.
    """
    measures = [c for c in readings.columns if c not in ("place", "at")]
    daily = readings.groupBy("place", F.to_date("at").alias("day")).agg(
        F.sort_array(F.collect_list(F.struct("at", *measures))).alias("readings"))
    past = Window.partitionBy("place").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    timeline = daily.join(days.select("place", "day", F.lit(True).alias("_asked")), ["place", "day"], "full")
    last = F.last(F.try_element_at("readings", F.lit(-1)), ignorenulls=True).over(past)
    return timeline.withColumn("before", last).where("_asked").drop("_asked")


def weather_before_fire(wh: Warehouse) -> DataFrame:
    """Each dated and located fire with the latest reading of its municipality at or before its time, however old.

    Fires without such a reading keep their row, with NULLs.
    """
    fires = star_join(wh.fct_queimada.select(*FACT_KEYS), [(wh.dim_data, "id_data", ["date_time_iso"]),
                                                           (wh.dim_local_queimada, "id_local", ["id_local_clima"])])
    fires = fires.select(*FACT_KEYS, F.col("id_local_clima").alias("place"), F.col("date_time_iso").alias("at"),
                         F.to_date("date_time_iso").alias("day"))
    readings = star_join(wh.fct_clima.where("id_local is not null"), [(wh.dim_data, "id_data", ["date_time_iso"])]).select(
        F.col("id_local").alias("place"), F.col("date_time_iso").alias("at"), *WEATHER)
    days = readings_by_day(readings, fires.where("place is not null").select("place", "day").distinct())
    earlier = F.filter("readings", lambda r: r["at"] <= F.col("at"))
    found = fires.join(days, ["place", "day"], "left").withColumn(
        "reading", F.coalesce(F.try_element_at(earlier, F.lit(-1)), F.col("before")))
    age = F.floor(whole_seconds(F.col("reading.at"), F.col("at")) / 60).cast("bigint")
    return found.select(*FACT_KEYS, F.col("reading.at").alias("hora_leitura"), age.alias("idade_minutos"),
                        *[F.col(f"reading.{c}").alias(c) for c in WEATHER])
