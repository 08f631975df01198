"""Partial aggregates behind the stored fire results, which merge with those of a delivery.

Each result that counts or averages fires keeps a small table of sums per
group.  A delivery adds the sums of its rows and takes away those of the rows
it replaces, so refreshing a result reads neither fact again.  Results of the
weather fact alone do not change with fires; where a result sets fires beside
weather, the weather side is kept as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecube.functions.text import label_concat
from firecube.operators.aggregates import partition_totals
from firecube.operators.joins import drill_across
from firecube.plans import olap
from firecube.plans.schemas import FIRE_MEASURES
from firecube.plans.warehouse import Warehouse

SUMS = ["n", "n_values", "n_nan", "total"]
PLACE = ["id_municipio", "sigla_uf", "nome_uf", "nome_municipio"]


@dataclass(frozen=True)
class FireResult:
    """A stored result: the groups and the averaged measure of its sums, and how it follows from them.

    ``dated`` results leave fires without a date out.  ``weather`` gives the side that fires are set beside.
    """

    groups: list[str]
    measure: str | None
    finish: Callable[..., DataFrame]
    dated: bool = True
    weather: Callable[[Warehouse], DataFrame] | None = None


def _mean(name: str, add: Callable = lambda c: F.col(c)):
    return F.when(add("n_nan") > 0, F.lit(float("nan"))).when(add("n_values") > 0, add("total") / add("n_values")).alias(name)


def _risk_cube(sums: DataFrame) -> DataFrame:
    groups = [[F.col(c) for c in g] for g in (["ano", "nome_uf", "bioma"], ["ano", "nome_uf"], ["ano", "bioma"], ["ano"])]
    cube = sums.where("n_values > 0").groupingSets(groups, "ano", "bioma", "nome_uf").agg(_mean("media_risco_fogo", F.sum))
    return cube.select("ano", "bioma", "nome_uf", "media_risco_fogo")


def _counts_per_place(sums: DataFrame) -> DataFrame:
    totals = partition_totals(sums, {"count_focus_municipio": ["id_municipio"], "count_focus_uf": ["sigla_uf"]}, weight="n")
    return totals.select("nome_uf", "nome_municipio", "count_focus_municipio", "count_focus_uf").distinct()


def _power_per_month(sums: DataFrame) -> DataFrame:
    return sums.where("n_values > 0").select("nome_uf", "mes", _mean("media_potencia"))


def _power_beside_humidity(sums: DataFrame, weather: DataFrame) -> DataFrame:
    both = drill_across(sums, weather, ["regiao_uf", "trimestre"])
    return both.select("regiao_uf", "trimestre", _mean("media_potencia_radiativa_fogo"), "media_umidade_relativa")


def _counts_beside_air(sums: DataFrame, weather: DataFrame) -> DataFrame:
    both = drill_across(weather, sums, {"id_local": "id_local_clima", "hora": "id_horario_clima"})
    return both.select("hora", label_concat("nome_municipio", "sigla_uf").alias("nome_municipio"),
                       F.col("n").alias("count_focus"), "media_pm25_ugm3", "media_temperature")


FIRE_RESULTS = {
    "cube_bioma_risco_fogo_mat": FireResult(["ano", "bioma", "nome_uf"], "risco_fogo", _risk_cube),
    "drilldown_count_local_mat": FireResult(PLACE, None, _counts_per_place, dated=False),
    "pivot_query_potencia_mes_uf_mat": FireResult(["nome_uf", "mes"], "potencia_radiativa_fogo", _power_per_month),
    "drill_across_umidade_potencia_mat": FireResult(
        ["regiao_uf", "trimestre"], "potencia_radiativa_fogo", _power_beside_humidity, weather=olap.humidity_by_quarter),
    "drill_across_horario_mat": FireResult(
        ["id_horario_clima", "id_local_clima"], None, _counts_beside_air, weather=olap.air_by_hour),
}


def described_fires(wh: Warehouse, fires: DataFrame) -> DataFrame:
    """``fires`` (fact rows with ``sign``, -1 for rows to take away) with all that results group by.

    Fires without a place are left out; ``dated`` tells which have a date and time.
    """
    days = wh.dim_data.select("id_data", F.col("id_data").alias("_day"), "ano", "mes", "trimestre")
    times = wh.dim_horario_queimada.select("id_horario", F.col("id_horario").alias("_time"), "id_horario_clima")
    rows = fires.join(wh.dim_local_queimada.select("id_local", "regiao_uf", "bioma", "id_local_clima", *PLACE), "id_local")
    rows = rows.join(days, "id_data", "left").join(times, "id_horario", "left")
    groups = dict.fromkeys(g for r in FIRE_RESULTS.values() for g in r.groups)
    measures = dict.fromkeys(r.measure for r in FIRE_RESULTS.values() if r.measure)
    return rows.select(*groups, *measures, "sign", (F.col("_day").isNotNull() & F.col("_time").isNotNull()).alias("dated"))


def fire_sums(described: DataFrame, result: FireResult) -> DataFrame:
    """The sums of ``described_fires`` per group of a result."""
    rows = described.where("dated") if result.dated else described
    value = F.col(result.measure) if result.measure else F.lit(None).cast("double")
    signed = {"n": F.lit(1), "n_values": F.when(value.isNotNull(), 1), "n_nan": F.when(F.isnan(value), 1), "total": F.nanvl(value, F.lit(0.0))}
    return rows.groupBy(*result.groups).agg(*[F.coalesce(F.sum(F.col("sign") * v), F.lit(0)).alias(c) for c, v in signed.items()])


def merge_sums(stored: DataFrame, change: DataFrame, groups: list[str]) -> DataFrame:
    """Stored sums with those of a change added; groups left without rows disappear."""
    both = stored.unionByName(change).groupBy(*groups).agg(*[F.sum(c).alias(c) for c in SUMS])
    return both.where("n > 0")


def changed_rows(found: DataFrame) -> DataFrame:
    """Signed fact rows of a delivery: each incoming row, and the stored one that it replaces.

    ``found`` has the fact's columns and the stored measures of the same key in ``_old``.
    """
    keys = [c for c in found.columns if c not in (*FIRE_MEASURES, "_old")]
    new = found.select(*keys, *FIRE_MEASURES, F.lit(1).alias("sign"))
    old = found.where("_old is not null").select(*keys, *[F.col(f"_old.{m}").alias(m) for m in FIRE_MEASURES], F.lit(-1).alias("sign"))
    return new.unionByName(old)


def finish(name: str, parts: Mapping[str, DataFrame]) -> DataFrame:
    """A stored result from its ``sums`` and, where it has one, its ``weather`` side."""
    sides = [parts["sums"]] + ([parts["weather"]] if "weather" in parts else [])
    return FIRE_RESULTS[name].finish(*sides)
