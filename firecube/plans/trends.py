"""Analyses over the years: long-term change, the effect of fires on the air, and a forecast of fires.

Each function takes a ``Warehouse`` and returns a DataFrame.  Facts are
reduced to one row per place and month (or day) before they meet anything
else, so a municipality with very many fires costs no task more than others.
Monthly counts that a result reads several times are written once, so each
fact meets its dimensions once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firecube.operators.joins import star_join
from firecube.plans.warehouse import Warehouse
from firecube.session import written

# Slopes below this size are rounding noise of a constant series.
SLOPE_EPS = 1e-9
WEATHER = ["temperatura", "umidade_relativa", "precipitacao_dia"]
POLLUTANTS = {"pm25": "pm25_ugm3", "co": "co_ppb", "o3": "o3_ppb"}


def month_number(year: Column | str = "ano", month: Column | str = "mes") -> Column:
    """Months since year 0, so that consecutive months differ by one."""
    year, month = (F.col(c) if isinstance(c, str) else c for c in (year, month))
    return (year * 12 + month - 1).cast("int")


def _with_months(places: DataFrame, first: DataFrame, last: DataFrame) -> DataFrame:
    """Every row of ``places`` once per month from ``first`` to ``last`` (tables of one value)."""
    spans = places.withColumn("_first", first.scalar()).withColumn("_last", last.scalar())
    spans = spans.where("_first is not null").withColumn("m", F.explode(F.sequence("_first", "_last")))
    return spans.drop("_first", "_last")


def long_term_trends(wh: Warehouse) -> DataFrame:
    """Yearly change of fires, temperature, humidity and rain per region and month of year.

    A month without fires counts as zero between the first and the last month
    with fires; missing weather is skipped.
    """
    fires = star_join(wh.fct_queimada.select("id_data", "id_local"), [
        (wh.dim_data, "id_data", ["ano", "mes"]),
        (wh.dim_local_queimada.where("regiao_uf is not null"), "id_local", ["regiao_uf"])])
    counts = written(fires.groupBy("regiao_uf", month_number().alias("m")).agg(F.count(F.lit(1)).alias("n")), "region-months")
    months = _with_months(counts.select("regiao_uf").distinct(), counts.agg(F.min("m")), counts.agg(F.max("m")))
    fire_years = months.join(counts, ["regiao_uf", "m"], "left").select(
        "regiao_uf", (F.col("m") % 12 + 1).alias("mes"), F.floor(F.col("m") / 12).cast("int").alias("ano"),
        F.lit("count_focus").alias("medida"), F.coalesce("n", F.lit(0)).cast("double").alias("valor"))
    weather = star_join(wh.fct_clima.select("id_data", "id_local", *WEATHER), [
        (wh.dim_data, "id_data", ["ano", "mes"]),
        (wh.dim_local_clima.where("regiao_uf is not null"), "id_local", ["regiao_uf"])])
    weather_years = (weather.groupBy("regiao_uf", "mes", "ano").agg(*[F.avg(c).alias(c) for c in WEATHER])
                     .unpivot(["regiao_uf", "mes", "ano"], WEATHER, "medida", "valor"))
    slope = F.regr_slope("valor", "ano")
    return (fire_years.unionByName(weather_years).where("valor is not null").groupBy("regiao_uf", "mes", "medida")
            .agg(F.count(F.lit(1)).alias("n_anos"), F.avg("valor").alias("media"),
                 F.when(F.count(F.lit(1)) > 1, F.when(F.abs(slope) < SLOPE_EPS, 0.0).otherwise(slope)).alias("tendencia")))


def fire_air_quality_impact(wh: Warehouse) -> DataFrame:
    """Pollutants of readings with a fire in the 24 hours before them, beside those of other readings.

    The first fire of a reading's own day and the last fire of the day before
    decide whether it was exposed, so two times per place and day stand for
    all fires and no range join is needed.
    """
    day = F.col("date_time_iso").cast("date")
    fires = star_join(wh.fct_queimada.select("id_data", "id_local"), [
        (wh.dim_data, "id_data", ["date_time_iso"]),
        (wh.dim_local_queimada.where("id_local_clima is not null"), "id_local", ["id_local_clima"])])
    daily = fires.groupBy(F.col("id_local_clima").alias("id_local"), day.alias("dia")).agg(
        F.min("date_time_iso").alias("first"), F.max("date_time_iso").alias("last"))
    none = F.lit(None).cast("timestamp_ntz")
    # Each day of fires counts for itself and for the day after it.
    near = (daily.select("id_local", F.inline(F.array(
                F.struct("dia", "first", none.alias("before")),
                F.struct(F.date_add("dia", 1).alias("dia"), none.alias("first"), F.col("last").alias("before")))))
            .groupBy("id_local", "dia").agg(F.max("first").alias("first"), F.max("before").alias("before")))
    readings = star_join(wh.fct_clima.select("id_data", "id_local", *POLLUTANTS.values()), [
        (wh.dim_data, "id_data", ["date_time_iso", "mes"]), (wh.dim_local_clima, "id_local", [])])
    exposed = F.coalesce(F.col("first") <= F.col("date_time_iso"), F.lit(False)) | F.coalesce(
        F.col("before") > F.col("date_time_iso") - F.expr("interval 24 hours"), F.lit(False))
    marked = readings.withColumn("dia", day).join(near, ["id_local", "dia"], "left").withColumn("exposed", exposed)
    means = [F.avg(F.when(F.col("exposed") == with_fires, F.col(column))).alias(f"{name}_{suffix}_focos")
             for name, column in POLLUTANTS.items() for suffix, with_fires in (("com", True), ("sem", False))]
    return marked.groupBy("id_local", "mes").agg(
        F.count_if("exposed").alias("n_com_focos"), F.count_if(~F.col("exposed")).alias("n_sem_focos"), *means)


def fires_by_month(wh: Warehouse) -> DataFrame:
    """(id_municipio, m, n): fires per municipality and month, written once; those without a readable code count under NULL."""
    fires = star_join(wh.fct_queimada.select("id_data", "id_local"), [
        (wh.dim_data, "id_data", ["ano", "mes"]), (wh.dim_local_queimada, "id_local", ["id_municipio"])])
    return written(fires.groupBy("id_municipio", month_number().alias("m")).agg(F.count(F.lit(1)).alias("n")), "monthly-fires")


def monthly_fires(wh: Warehouse) -> DataFrame:
    """(id_municipio, m, n): fires per municipality and month; fires without a readable code are left out."""
    return fires_by_month(wh).where("id_municipio is not null")


def forecast_year(counts: DataFrame, start: DataFrame) -> DataFrame:
    """(id_municipio, m, previsao) for the twelve months from ``start`` (a table of one month number).

    The forecast is the municipality's mean for the same month over all earlier
    years, scaled by how the fires of the whole table in the last twelve months
    compare with an average year.  Only months before ``start`` are read.
    """
    past = counts.withColumn("_start", start.scalar()).where("m < _start")
    # Fires of the last twelve months as a share of all earlier ones.
    share = past.agg((F.sum(F.when(F.col("m") >= F.col("_start") - 12, F.col("n"))) / F.sum("n")).alias("share"))
    target = F.col("_start") + F.pmod(F.col("m") - F.col("_start"), F.lit(12))
    sums = past.groupBy("id_municipio", target.alias("m")).agg(F.sum("n").alias("total"))
    months = _with_months(past.select("id_municipio").distinct(), start, start.select(F.col(start.columns[0]) + 11))
    return (months.join(sums, ["id_municipio", "m"], "left").withColumn("_share", share.scalar())
            .select("id_municipio", "m", F.coalesce(F.col("total") * F.col("_share"), F.lit(0.0)).alias("previsao")))


def fire_forecast(wh: Warehouse, by_month: DataFrame | None = None) -> DataFrame:
    """Forecast and true number of fires per municipality for the latest twelve months.

    ``by_month`` is the result of :func:`fires_by_month`, if it is at hand.
    """
    by_month = fires_by_month(wh) if by_month is None else by_month
    counts = by_month.where("id_municipio is not null")
    forecast = forecast_year(counts, _latest_month(by_month, -11))
    return forecast.join(counts, ["id_municipio", "m"], "left").select(
        "id_municipio", *_year_and_month(), F.coalesce("n", F.lit(0)).alias("count_focus"), "previsao")


def next_year_forecast(wh: Warehouse, by_month: DataFrame | None = None) -> DataFrame:
    """Forecast number of fires per municipality for the twelve months after the latest data.

    ``by_month`` is the result of :func:`fires_by_month`, if it is at hand.
    """
    by_month = fires_by_month(wh) if by_month is None else by_month
    counts = by_month.where("id_municipio is not null")
    return forecast_year(counts, _latest_month(by_month, 1)).select("id_municipio", *_year_and_month(), "previsao")


def _latest_month(by_month: DataFrame, shift: int) -> DataFrame:
    """The month number of the latest fire, moved by ``shift`` months."""
    return by_month.agg((F.max("m") + shift).alias("m"))


def _year_and_month() -> list[Column]:
    return [F.floor(F.col("m") / 12).cast("int").alias("ano"), (F.col("m") % 12 + 1).alias("mes")]
