"""OLAP queries over the constellation.

Each function takes a ``Warehouse`` and returns a lazy DataFrame.  Facts
join their dimensions by plain key equality (inner), so facts with NULL or
dangling keys drop out.  Only the attributes a query uses are read from each
dimension.  Aggregations run before any window, drill-across joins meet two
already-aggregated sides, and grouping sets expand a pre-aggregated result
instead of the raw facts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firecube.functions.text import label_concat
from firecube.model import STARS, Star
from firecube.functions.calendar import hour_start
from firecube.operators.aggregates import (
    Measure,
    circular_stats,
    correlation,
    count_rows,
    group_aggregate,
    group_moments,
    grouping_sets,
    mean,
    partition_totals,
    pearson_of_groups,
    pivot_wide,
    semi_additive,
)
from firecube.operators.joins import drill_across, star_join
from firecube.operators.ordering import sort_rows
from firecube.plans.warehouse import Warehouse

MONTHS = list(range(1, 13))


def _fires(wh: Warehouse, *cols: str) -> DataFrame:
    return wh.fct_queimada.select(*cols)


def _weather(wh: Warehouse, *cols: str) -> DataFrame:
    return wh.fct_clima.select(*cols)


# ----------------------------------------------------------- the eight queries


def cube_fire_risk(wh: Warehouse) -> DataFrame:
    """Mean fire risk per year, cubed over state name and biome, no grand total."""
    f = _fires(wh, "id_data", "id_local", "risco_fogo").where(F.col("risco_fogo").isNotNull())
    j = star_join(f, [(wh.dim_data, "id_data", ["ano"]), (wh.dim_local_queimada, "id_local", ["nome_uf", "bioma"])])
    out = grouping_sets(
        j, [["ano", "nome_uf", "bioma"], ["ano", "nome_uf"], ["ano", "bioma"], ["ano"]],
        [mean("media_risco_fogo", "risco_fogo")], columns=["ano", "bioma", "nome_uf"],
    )
    return out.select("ano", "bioma", "nome_uf", "media_risco_fogo")


def rollup_precipitation(wh: Warehouse) -> DataFrame:
    """Mean daily rain over (year, region, state, month), (year, region) and ()."""
    w = _weather(wh, "id_data", "id_local", "precipitacao_dia")
    j = star_join(w, [(wh.dim_data, "id_data", ["ano", "mes"]),
                      (wh.dim_local_clima, "id_local", ["regiao_uf", "nome_uf"])])
    out = grouping_sets(
        j, [["ano", "regiao_uf", "nome_uf", "mes"], ["ano", "regiao_uf"], []],
        [mean("media_precipitacao", "precipitacao_dia")], columns=["ano", "mes", "nome_uf", "regiao_uf"],
    )
    return out.select("ano", "mes", "nome_uf", "regiao_uf", "media_precipitacao")


def drill_down_fire_counts(wh: Warehouse) -> DataFrame:
    """All-time fire count per municipality beside its state's total.

    Counts are taken per location first; the two totals are windows over
    that small aggregate (codes for the municipality total, so all NULL codes
    form one group across states).
    """
    f = _fires(wh, "id_local")
    j = star_join(f, [(wh.dim_local_queimada, "id_local",
                       ["id_municipio", "sigla_uf", "nome_uf", "nome_municipio"])])
    per_place = j.groupBy("id_municipio", "sigla_uf", "nome_uf", "nome_municipio").agg(
        F.count(F.lit(1)).alias("_n"))
    totals = partition_totals(
        per_place, {"count_focus_municipio": ["id_municipio"], "count_focus_uf": ["sigla_uf"]}, weight="_n")
    return totals.select("nome_uf", "nome_municipio", "count_focus_municipio", "count_focus_uf").distinct()


def pivot_fire_power(wh: Warehouse) -> DataFrame:
    """Mean fire power per state name and month of year, long form."""
    f = _fires(wh, "id_data", "id_local", "potencia_radiativa_fogo").where(
        F.col("potencia_radiativa_fogo").isNotNull())
    j = star_join(f, [(wh.dim_local_queimada, "id_local", ["nome_uf"]), (wh.dim_data, "id_data", ["mes"])])
    return group_aggregate(j, ["nome_uf", "mes"], [mean("media_potencia", "potencia_radiativa_fogo")])


def slice_september_rain(wh: Warehouse, month: int = 9) -> DataFrame:
    """Mean daily rain per state name for one month of year, wettest first."""
    w = _weather(wh, "id_data", "id_local", "precipitacao_dia")
    dates = wh.dim_data.where(F.col("mes") == month)
    j = star_join(w, [(dates, "id_data", ["mes"]), (wh.dim_local_clima, "id_local", ["nome_uf"])])
    out = j.groupBy("nome_uf").agg(F.avg("precipitacao_dia").alias("media_precipitacao"))
    out = out.select(F.lit(month).cast("int").alias("mes"), "nome_uf", "media_precipitacao")
    return sort_rows(out, [("media_precipitacao", "desc", "nulls_first")])


def _air_quality(wh: Warehouse, months: Sequence[int], region: str, by: Sequence[str],
                 hours: tuple[int, int] | None = None) -> DataFrame:
    w = _weather(wh, "id_data", "id_local", "id_horario", "co_ppb", "pm25_ugm3", "o3_ppb")
    dates = wh.dim_data.where(F.col("mes").isin(list(months)))
    places = wh.dim_local_clima.where(F.col("regiao_uf") == region)
    # Places first: they are few, so readings of other regions are gone before dates, which are many, are looked up.
    dims = [(places, "id_local", ["nome_municipio"]), (dates, "id_data", ["dia_ano"])]
    if hours is not None:
        dims.append((wh.dim_horario_clima.where(F.col("hora").between(*hours)), "id_horario", ["hora"]))
    j = star_join(w, dims)
    return group_aggregate(j, by, [mean("media_co_ppb", "co_ppb"), mean("media_pm25_ugm3", "pm25_ugm3"),
                                   mean("media_o3_ppb", "o3_ppb")])


def dice_air_quality(wh: Warehouse, months: Sequence[int] = (7, 8, 9), region: str = "Norte") -> DataFrame:
    """Mean CO, PM2.5 and ozone per day of year and municipality name."""
    return _air_quality(wh, months, region, ["dia_ano", "nome_municipio"])


def humidity_by_quarter(wh: Warehouse) -> DataFrame:
    """Mean humidity per region and quarter."""
    w = star_join(_weather(wh, "id_data", "id_local", "umidade_relativa"),
                  [(wh.dim_local_clima, "id_local", ["regiao_uf"]), (wh.dim_data, "id_data", ["trimestre"])])
    return group_aggregate(w, ["regiao_uf", "trimestre"], [mean("media_umidade_relativa", "umidade_relativa")])


def drill_across_humidity_power(wh: Warehouse) -> DataFrame:
    """Mean fire power beside mean humidity per region and quarter, cells in both facts."""
    f = star_join(_fires(wh, "id_data", "id_local", "potencia_radiativa_fogo"),
                  [(wh.dim_local_queimada, "id_local", ["regiao_uf"]), (wh.dim_data, "id_data", ["trimestre"])])
    fa = group_aggregate(f, ["regiao_uf", "trimestre"],
                         [mean("media_potencia_radiativa_fogo", "potencia_radiativa_fogo")])
    out = drill_across(fa, humidity_by_quarter(wh), ["regiao_uf", "trimestre"])
    return out.select("regiao_uf", "trimestre", "media_potencia_radiativa_fogo", "media_umidade_relativa")


def air_by_hour(wh: Warehouse) -> DataFrame:
    """Mean PM2.5 and temperature per weather location and hour of day."""
    w = star_join(_weather(wh, "id_local", "id_horario", "pm25_ugm3", "temperatura"),
                  [(wh.dim_local_clima, "id_local", ["nome_municipio", "sigla_uf"]),
                   (wh.dim_horario_clima, "id_horario", ["hora"])])
    return w.groupBy("id_local", "hora", "nome_municipio", "sigla_uf").agg(
        F.avg("pm25_ugm3").alias("media_pm25_ugm3"), F.avg("temperatura").alias("media_temperature"))


def drill_across_hourly(wh: Warehouse) -> DataFrame:
    """Fire count beside mean PM2.5 and temperature per weather location and hour.

    Fires reach the weather star through the two bridge keys (minute -> hour,
    point -> municipality); fires outside the reading hours find no partner.
    """
    f = star_join(_fires(wh, "id_local", "id_horario"),
                  [(wh.dim_horario_queimada, "id_horario", ["id_horario_clima"]),
                   (wh.dim_local_queimada, "id_local", ["id_local_clima"])])
    fa = f.groupBy("id_horario_clima", "id_local_clima").agg(F.count(F.lit(1)).alias("count_focus"))
    j = drill_across(air_by_hour(wh), fa, {"id_local": "id_local_clima", "hora": "id_horario_clima"})
    return j.select(
        F.col("hora").cast("int"),
        label_concat("nome_municipio", "sigla_uf").alias("nome_municipio"),
        F.col("count_focus").cast("bigint"),
        "media_pm25_ugm3",
        "media_temperature",
    )


# ------------------------------------------------- analyses from the design


def pivot_wide_state_month(wh: Warehouse) -> DataFrame:
    """Total fire power as a state x month matrix (columns mes_01 .. mes_12)."""
    f = star_join(_fires(wh, "id_data", "id_local", "potencia_radiativa_fogo"),
                  [(wh.dim_local_queimada, "id_local", ["nome_uf"]), (wh.dim_data, "id_data", ["mes"])])
    return pivot_wide(f, ["nome_uf"], "mes", MONTHS, F.sum("potencia_radiativa_fogo"),
                      names=[f"mes_{m:02d}" for m in MONTHS])


def pivot_wide_month_state(wh: Warehouse, state_names: Sequence[str]) -> DataFrame:
    """The transpose: one row per month, one column per state name.

    ``state_names`` fixes the columns (the state directory's names); fires
    whose state is unknown go to the column ``uf_desconhecida``.
    """
    f = star_join(_fires(wh, "id_data", "id_local", "potencia_radiativa_fogo"),
                  [(wh.dim_local_queimada, "id_local", ["nome_uf"]), (wh.dim_data, "id_data", ["mes"])])
    names = sorted(set(state_names))
    f = f.withColumn("_uf", F.coalesce(F.col("nome_uf"), F.lit("uf_desconhecida")))
    values = [*names, "uf_desconhecida"]
    return pivot_wide(f, ["mes"], "_uf", values, F.sum("potencia_radiativa_fogo")).orderBy("mes")


def _levels(gid: Column, mapping: Mapping[int, object]) -> Column:
    out = None
    for g, label in mapping.items():
        out = F.when(gid == g, F.lit(label)) if out is None else out.when(gid == g, F.lit(label))
    return out


def drill_down_by_year(wh: Warehouse) -> DataFrame:
    """Fire count per state and year, and per municipality and year."""
    f = star_join(_fires(wh, "id_data", "id_local"),
                  [(wh.dim_local_queimada, "id_local", ["sigla_uf", "nome_uf", "id_municipio", "nome_municipio"]),
                   (wh.dim_data, "id_data", ["ano"])])
    cols = ["ano", "sigla_uf", "nome_uf", "id_municipio", "nome_municipio"]
    out = grouping_sets(
        f, [["ano", "sigla_uf", "nome_uf"], cols], [count_rows("count_focus")], columns=cols, grouping_id="_gid")
    # grouping_id bits follow ``cols``; a set that drops the two municipality
    # columns has the two lowest bits set.
    nivel = _levels(F.col("_gid"), {3: "uf", 0: "municipio"})
    return out.select(nivel.alias("nivel"), F.col("ano").cast("int"), "sigla_uf", "nome_uf",
                      F.col("id_municipio").cast("int"), "nome_municipio", "count_focus")


def drill_down_biome_risk(wh: Warehouse) -> DataFrame:
    """Mean fire risk from state x year down to municipality x biome x year."""
    f = star_join(_fires(wh, "id_data", "id_local", "risco_fogo"),
                  [(wh.dim_local_queimada, "id_local", ["sigla_uf", "id_municipio", "bioma"]),
                   (wh.dim_data, "id_data", ["ano"])])
    out = drill_down(f, ["sigla_uf", "id_municipio", "bioma"], ["ano"],
                     [mean("media_risco_fogo", "risco_fogo"), count_rows("n_focos")])
    return out.select("nivel", F.col("ano").cast("int"), "sigla_uf", F.col("id_municipio").cast("int"), "bioma",
                      "media_risco_fogo", "n_focos")


def dice_afternoon_air_quality(wh: Warehouse, months: Sequence[int] = (7, 8, 9), region: str = "Norte",
                               hours: tuple[int, int] = (12, 18)) -> DataFrame:
    """Q6 split by hour of day, limited to afternoon readings."""
    out = _air_quality(wh, months, region, ["dia_ano", "hora", "nome_municipio"], hours)
    return out.select("dia_ano", F.col("hora").cast("int"), "nome_municipio",
                      "media_co_ppb", "media_pm25_ugm3", "media_o3_ppb")


def semi_additive_precipitation(wh: Warehouse) -> DataFrame:
    """Monthly rain per state: summed over time per location, then averaged."""
    w = star_join(_weather(wh, "id_data", "id_local", "precipitacao_dia"),
                  [(wh.dim_data, "id_data", ["ano", "mes"]), (wh.dim_local_clima, "id_local", ["sigla_uf"])])
    out = semi_additive(w, ["id_local"], ["ano", "mes", "sigla_uf"], "precipitacao_dia", "sum", "avg",
                        "media_precipitacao_mensal", "n_locais")
    return out.select("ano", "mes", "sigla_uf", "media_precipitacao_mensal", "n_locais")


def semi_additive_dry_days(wh: Warehouse) -> DataFrame:
    """Dry days per state and month: max over time per fire location, then the mean."""
    f = star_join(_fires(wh, "id_data", "id_local", "dias_sem_chuva"),
                  [(wh.dim_data, "id_data", ["ano", "mes"]), (wh.dim_local_queimada, "id_local", ["sigla_uf"])])
    out = semi_additive(f, ["id_local"], ["ano", "mes", "sigla_uf"], "dias_sem_chuva", "max", "avg",
                        "media_dias_sem_chuva", "n_locais")
    return out.select("ano", "mes", "sigla_uf", F.col("media_dias_sem_chuva").cast("double"), "n_locais")


def wind_direction_stats(wh: Warehouse) -> DataFrame:
    """Circular mean and most frequent wind direction per state and month of year."""
    w = star_join(_weather(wh, "id_data", "id_local", "vento_direcao"),
                  [(wh.dim_local_clima, "id_local", ["sigla_uf"]), (wh.dim_data, "id_data", ["mes"])])
    return circular_stats(w, ["sigla_uf", "mes"], "vento_direcao")


def _fires_by_clock_hour(wh: Warehouse, *measures: str) -> DataFrame:
    f = star_join(_fires(wh, "id_data", "id_local", *measures),
                  [(wh.dim_data, "id_data", ["date_time_iso"]),
                   (wh.dim_local_queimada.where(F.col("id_local_clima").isNotNull()), "id_local",
                    ["id_local_clima"])])
    return f.withColumn("hora_inicio", hour_start(F.col("date_time_iso")))


def _weather_readings(wh: Warehouse, *measures: str) -> DataFrame:
    return star_join(_weather(wh, "id_data", "id_local", *measures),
                     [(wh.dim_data, "id_data", ["date_time_iso"])])


def same_hour_weather(wh: Warehouse) -> DataFrame:
    """Fires per weather location and clock hour, beside that hour's reading."""
    fa = _fires_by_clock_hour(wh).groupBy("id_local_clima", "hora_inicio").agg(
        F.count(F.lit(1)).alias("count_focus"))
    w = _weather_readings(wh, "temperatura", "umidade_relativa", "pm25_ugm3", "precipitacao_dia")
    j = drill_across(fa, w, {"id_local_clima": "id_local", "hora_inicio": "date_time_iso"})
    return j.select("id_local_clima", "hora_inicio", "count_focus", "temperatura", "umidade_relativa",
                    "pm25_ugm3", "precipitacao_dia")


def measure_correlation(wh: Warehouse) -> DataFrame:
    """Pearson correlation of fire power with dry days, fire risk and same-hour humidity."""
    f = _fires(wh, "potencia_radiativa_fogo", "dias_sem_chuva", "risco_fogo")
    # Both pairs of fire measures come from one scan.
    own = f.agg(*[correlation("potencia_radiativa_fogo", y).alias(y) for y in ("dias_sem_chuva", "risco_fogo")])
    own = own.select(F.inline(F.array(*[
        F.struct(F.lit(f"potencia_vs_{y}").alias("par"), F.col(f"{y}.n").alias("n"), F.col(f"{y}.correlacao").alias("correlacao"))
        for y in own.columns])))
    # Fires of one weather location and clock hour all pair with the same
    # reading, so they are reduced to count, mean and squared deviations
    # before the join: a burst of detections never moves as raw rows.
    fh = group_moments(_fires_by_clock_hour(wh, "potencia_radiativa_fogo"), ["id_local_clima", "hora_inicio"],
                       "potencia_radiativa_fogo")
    w = _weather_readings(wh, "umidade_relativa").where(F.col("umidade_relativa").isNotNull())
    groups = drill_across(fh, w, {"id_local_clima": "id_local", "hora_inicio": "date_time_iso"})
    hum = pearson_of_groups(groups, "umidade_relativa").select(
        F.lit("potencia_vs_umidade").alias("par"), "n", "correlacao")
    return own.unionByName(hum)


# ------------------------------------------------------------ generic drill-down


def drill_down(df: DataFrame, hierarchy: Sequence[str], by: Sequence[str], measures: Sequence[Measure],
               level_column: str = "nivel", from_level: int = 1) -> DataFrame:
    """Aggregate at every level of a hierarchy at once, coarse to fine.

    ``hierarchy`` lists the levels (e.g. state, municipality, biome); level
    ``k`` groups by ``by`` plus the first ``k`` levels, starting at
    ``from_level``.  Columns below a row's level are NULL; ``level_column``
    holds ``k``.  One grouping-sets aggregate over a pre-aggregate computes
    all levels, so the facts are read once.
    """
    levels = list(hierarchy)
    columns = [*by, *levels]
    sets = [[*by, *levels[:k]] for k in range(from_level, len(levels) + 1)]
    out = grouping_sets(df, sets, measures, columns=columns, grouping_id="_gid")
    # grouping_id sets one bit per column left out, the last column lowest.
    level = {(1 << (len(levels) - k)) - 1: k for k in range(from_level, len(levels) + 1)}
    return out.select(_levels(F.col("_gid"), level).cast("int").alias(level_column), *columns,
                      *[m.name for m in measures])


# ------------------------------------------------------------ generic request


def _parse_filter(column: str, cond) -> Column:
    c = F.col(column)
    if isinstance(cond, Column):
        return cond
    if isinstance(cond, tuple) and len(cond) == 2:
        return c.between(cond[0], cond[1])
    if isinstance(cond, (list, set, frozenset)):
        return c.isin(list(cond))
    if cond is None:
        return c.isNull()
    return c == cond


def olap_query(wh: Warehouse, star: str | Star, measures: Sequence[Measure], levels: Sequence[str],
               filters: Mapping[str, object] | None = None,
               sets: Sequence[Sequence[str]] | None = None, grouping_id: str | None = None) -> DataFrame:
    """A caller-defined OLAP request over one star.

    ``levels`` are the attributes to group by; ``filters`` maps an attribute
    to a value, a list of values, a ``(low, high)`` range or a Column;
    ``sets`` turns the grouping into grouping sets (roll-up, cube, or any
    list of subsets of ``levels``).  Only the dimensions that supply a level
    or a filter are joined, with the filter applied to the dimension before
    the join.
    """
    star = STARS[star] if isinstance(star, str) else star
    filters = dict(filters or {})
    tables = wh.tables()
    needed: dict[str, list[str]] = {}
    dim_filters: dict[str, list[Column]] = {}
    fact_filters: list[Column] = []
    for attr in [*levels, *filters]:
        d = star.dimension_for(attr)
        if d is None:
            continue
        needed.setdefault(d.table, [])
        if attr in levels and attr not in needed[d.table]:
            needed[d.table].append(attr)
    for attr, cond in filters.items():
        d = star.dimension_for(attr)
        if d is None:
            fact_filters.append(_parse_filter(attr, cond))
        else:
            dim_filters.setdefault(d.table, []).append(_parse_filter(attr, cond))
    fact_cols = {m.column for m in measures if m.column} | {lv for lv in levels if star.dimension_for(lv) is None}
    keys = [d.key for d in star.dimensions if d.table in needed]
    fact = tables[star.fact].select(*sorted(set(keys) | fact_cols | _filter_columns(filters, star)))
    for cond in fact_filters:
        fact = fact.where(cond)
    dims = []
    for d in star.dimensions:
        if d.table not in needed:
            continue
        table = tables[d.table]
        for cond in dim_filters.get(d.table, []):
            table = table.where(cond)
        dims.append((table, d.key, needed[d.table]))
    j = star_join(fact, dims)
    if sets is not None:
        return grouping_sets(j, sets, measures, columns=list(levels), grouping_id=grouping_id)
    return group_aggregate(j, list(levels), measures)


def _filter_columns(filters: Mapping[str, object], star: Star) -> set[str]:
    return {a for a in filters if star.dimension_for(a) is None}
