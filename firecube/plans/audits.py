"""Audits of a finished warehouse build and of the raw inputs.

Limits describe production data, so each family of rules takes them as
parameters with the defaults below.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firecube.functions.calendar import whole_days, whole_seconds
from firecube.operators import quality as Q
from firecube.operators.keys import dense_keys
from firecube.operators.ordering import top_n
from firecube.operators.setops import intersect_share
from firecube.plans.schemas import (
    FIRE_MEASURES,
    FIRE_POINT_ORDER,
    RAW_FIRES,
    RAW_WEATHER,
    WAREHOUSE_SCHEMAS,
    WAREHOUSE_TABLES,
)
from firecube.plans.warehouse import Warehouse

# Allowed values of the two categorical attributes, exactly as stored.
REGIONS = ["Norte", "Nordeste", "Centro-Oeste", "Sudeste", "Sul"]
BIOMES = ["Amazônia", "Cerrado", "Mata Atlântica", "Caatinga", "Pampa", "Pantanal"]

ROW_COUNT_LIMITS: dict[str, Q.Limit] = {
    "dim_data": Q.Limit(always=True),
    "dim_horario_clima": Q.Limit.exactly(24),
    "dim_horario_queimada": Q.Limit.exactly(1_440),
    "dim_local_clima": Q.Limit(10, 100_000),
    "dim_local_queimada": Q.Limit(1_000, 20_000_000),
    "fct_queimada": Q.Limit(100_000, 100_000_000),
    "fct_clima": Q.Limit(1_000_000, 1_000_000_000),
}

NOT_NULL = {
    "dim_data": ["id_data", "date_time_iso"],
    "dim_horario_queimada": ["id_horario", "hora", "minuto"],
    "dim_horario_clima": ["id_horario", "hora"],
    "dim_local_clima": ["id_local", "id_municipio", "sigla_uf"],
    "dim_local_queimada": ["id_local", "id_municipio", "sigla_uf"],
    "fct_queimada": ["id_data", "id_local", "id_horario"],
    "fct_clima": ["id_data", "id_local"],
}
FACT_KEY = ["id_data", "id_local", "id_horario"]

NULL_SHARE_LIMITS = {
    "fct_queimada": {m: 0.30 for m in FIRE_MEASURES},
    "fct_clima": {
        **{m: 0.50 for m in ["temperatura", "umidade_relativa", "vento_velocidade", "vento_direcao"]},
        **{m: 0.80 for m in ["co_ppb", "no2_ppb", "o3_ppb", "pm25_ugm3", "so2_ugm3", "precipitacao_dia"]},
    },
}

# (column, low, high); None leaves a side open.
RANGES = {
    "dim_data": [("id_data", 0, None), ("dia", 1, 31), ("mes", 1, 12), ("semestre", 1, 2), ("trimestre", 1, 4),
                 ("dia_semana", 1, 7), ("dia_ano", 1, 366), ("semana_ano", 1, 53), ("estacao", 1, 4)],
    "dim_horario_queimada": [("hora", 0, 23), ("minuto", 0, 59)],
    "dim_local_queimada": [("latitude", -34, 6), ("longitude", -74, -34)],
    "fct_queimada": [("precipitacao", 0, None), ("risco_fogo", 0, None), ("dias_sem_chuva", 0, None),
                     ("potencia_radiativa_fogo", -10, 10_000)],
    "fct_clima": [("temperatura", -50, 60), ("umidade_relativa", 0, 100), ("vento_direcao", 0, 360),
                  *[(c, 0, None) for c in ["vento_velocidade", "co_ppb", "no2_ppb", "o3_ppb", "pm25_ugm3",
                                           "so2_ugm3", "precipitacao_dia"]]],
}

DISTINCT_MINIMUMS = {
    "dim_local_clima": {"sigla_uf": 10},
    "dim_local_queimada": {"sigla_uf": 15, "bioma": 3, "regiao_uf": 3},
}

NATURAL_KEYS = {
    "dim_data": ("id_data", ["date_time_iso"]),
    "dim_local_clima": ("id_local", ["id_municipio", "sigla_uf"]),
    "dim_local_queimada": ("id_local", FIRE_POINT_ORDER),
}


def _tables(wh: Warehouse | Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return wh.tables() if isinstance(wh, Warehouse) else dict(wh)


def _spark(tables: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(tables.values())).sparkSession


# -------------------------------------------------------------- rule families


def row_count_rules(limits: Mapping[str, Q.Limit] | None = None) -> dict[str, list[Q.ScalarRule]]:
    limits = {**ROW_COUNT_LIMITS, **(limits or {})}
    return {t: [Q.row_count(limits[t])] for t in WAREHOUSE_TABLES}


def null_rules(share_limits: Mapping[str, Mapping[str, float]] | None = None) -> dict[str, list[Q.ScalarRule]]:
    share = {t: dict(v) for t, v in NULL_SHARE_LIMITS.items()}
    for t, v in (share_limits or {}).items():
        share.setdefault(t, {}).update(v)
    out: dict[str, list[Q.ScalarRule]] = {}
    for t, cols in NOT_NULL.items():
        out.setdefault(t, []).extend(Q.not_null(c) for c in cols)
    for t in ("fct_queimada", "fct_clima"):
        out[t].append(Q.null_key_rows(FACT_KEY))
        out[t].extend(Q.null_share(c, lim) for c, lim in share[t].items())
    return out


def range_rules() -> dict[str, list[Q.ScalarRule]]:
    return {t: [Q.in_range(c, lo, hi) for c, lo, hi in spec] for t, spec in RANGES.items()}


def domain_rules() -> dict[str, list[Q.ScalarRule]]:
    return {
        "dim_local_clima": [Q.in_domain("regiao_uf", REGIONS)],
        "dim_local_queimada": [Q.in_domain("regiao_uf", REGIONS), Q.in_domain("bioma", BIOMES)],
        "dim_horario_clima": [Q.required_values("hora", list(range(24)))],
    }


def row_rules() -> dict[str, list[Q.ScalarRule]]:
    two_chars = F.col("sigla_uf").isNull() | (F.char_length("sigla_uf") == 2)
    weekend = F.col("is_weekend") == (F.col("dia_semana") >= 6)
    return {
        "dim_local_clima": [Q.row_rule("sigla_uf", two_chars)],
        "dim_local_queimada": [Q.row_rule("sigla_uf", two_chars)],
        "dim_data": [Q.row_rule("is_weekend,dia_semana", weekend)],
    }


def distinct_rules(minimums: Mapping[str, Mapping[str, int]] | None = None) -> dict[str, list[Q.ScalarRule]]:
    mins = {t: dict(v) for t, v in DISTINCT_MINIMUMS.items()}
    for t, v in (minimums or {}).items():
        mins.setdefault(t, {}).update(v)
    return {t: [Q.distinct_min(c, m) for c, m in v.items()] for t, v in mins.items()}


def _scalar_report(tables: Mapping[str, DataFrame], families: list[dict[str, list[Q.ScalarRule]]],
                   only: set[str] | None = None) -> DataFrame:
    merged: dict[str, list[Q.ScalarRule]] = {}
    for fam in families:
        for t, rules in fam.items():
            merged.setdefault(t, []).extend(rules)
    parts = [Q.TableRules(t, rules).report(tables[t]) for t, rules in merged.items()
             if only is None or t in only]
    return Q.union_reports(_spark(tables), parts)


# Keys that each table should hold once.
UNIQUE_KEYS = [
    ("dim_data", ["id_data"]), ("dim_data", ["date_time_iso"]), ("dim_horario_queimada", ["id_horario"]),
    ("dim_horario_clima", ["id_horario"]), ("dim_local_clima", ["id_local"]), ("dim_local_clima", ["id_municipio", "sigla_uf"]),
    ("dim_local_queimada", ["id_local"]), ("fct_clima", FACT_KEY), ("fct_queimada", FACT_KEY),
]


def duplicate_report(tables: Mapping[str, DataFrame], share_limit: float = 0.005,
                     only: set[str] | None = None) -> DataFrame:
    parts = [Q.duplicates(tables[t], t, k, share_limit if t == "fct_queimada" else None)
             for t, k in UNIQUE_KEYS if only is None or t in only]
    return Q.union_reports(_spark(tables), parts)


REFERENCES = [
    ("fct_queimada", "id_data", "dim_data", "id_data", False),
    ("fct_queimada", "id_local", "dim_local_queimada", "id_local", False),
    ("fct_queimada", "id_horario", "dim_horario_queimada", "id_horario", False),
    ("fct_clima", "id_data", "dim_data", "id_data", False),
    ("fct_clima", "id_local", "dim_local_clima", "id_local", False),
    ("fct_clima", "id_horario", "dim_horario_clima", "id_horario", False),
    ("dim_local_queimada", "id_local_clima", "dim_local_clima", "id_local", True),
    ("dim_horario_queimada", "id_horario_clima", "dim_horario_clima", "id_horario", True),
]


def orphan_report(tables: Mapping[str, DataFrame], only: set[str] | None = None) -> DataFrame:
    refs = [r for r in REFERENCES if (only is None or r[0] in only) and _has(tables[r[2]], [r[3]])]
    parts = [Q.dangling(tables[c], c, fk, tables[p], pk) for c, fk, p, pk, _ in refs]
    parts.append(_scalar_report(tables, [null_fk_rules(refs)]))
    return Q.union_reports(_spark(tables), parts)


def null_fk_rules(refs=REFERENCES) -> dict[str, list[Q.ScalarRule]]:
    out: dict[str, list[Q.ScalarRule]] = {}
    for c, fk, _p, _pk, nullable in refs:
        out.setdefault(c, []).append(Q.null_fk(fk, nullable))
    return out


LINKS = [
    ("dim_local_queimada", "id_local_clima", "dim_local_clima", "id_local", ["id_municipio", "sigla_uf"]),
    ("dim_horario_queimada", "id_horario_clima", "dim_horario_clima", "id_horario", ["hora"]),
]


def _has(df: DataFrame, columns) -> bool:
    return all(c in df.columns for c in columns)


def link_report(tables: Mapping[str, DataFrame], only: set[str] | None = None) -> DataFrame:
    parts = [Q.link_agrees(tables[c], c, fk, tables[p], pk, cols) for c, fk, p, pk, cols in LINKS
             if (only is None or c in only) and _has(tables[p], [pk, *cols])]
    return Q.union_reports(_spark(tables), parts)


def dependency_report(tables: Mapping[str, DataFrame], only: set[str] | None = None) -> DataFrame:
    parts = []
    if only is None or "dim_horario_queimada" in only:
        parts.append(Q.dependency(tables["dim_horario_queimada"], "dim_horario_queimada", ["hora"],
                                  ["id_horario_clima"]))
    if only is None or "dim_local_queimada" in only:
        parts.append(Q.dependency(tables["dim_local_queimada"], "dim_local_queimada",
                                  ["id_municipio", "sigla_uf"], ["id_local_clima"]))
    return Q.union_reports(_spark(tables), parts)


def key_order_report(tables: Mapping[str, DataFrame], only: set[str] | None = None) -> DataFrame:
    parts = [Q.key_checks(tables[t], t, key, nk) for t, (key, nk) in NATURAL_KEYS.items()
             if only is None or t in only]
    return Q.union_reports(_spark(tables), parts)


# ------------------------------------------------------ one report per family


def audit_row_counts(wh, limits=None) -> DataFrame:
    return _scalar_report(_tables(wh), [row_count_rules(limits)])


def audit_nulls(wh, share_limits=None) -> DataFrame:
    return _scalar_report(_tables(wh), [null_rules(share_limits)])


def audit_ranges(wh) -> DataFrame:
    return _scalar_report(_tables(wh), [range_rules()])


def audit_domain(wh) -> DataFrame:
    return _scalar_report(_tables(wh), [domain_rules()])


def audit_row_rules(wh) -> DataFrame:
    return _scalar_report(_tables(wh), [row_rules()])


def audit_distinct_coverage(wh, minimums=None) -> DataFrame:
    return _scalar_report(_tables(wh), [distinct_rules(minimums)])


def audit_duplicates(wh, share_limit: float = 0.005) -> DataFrame:
    return duplicate_report(_tables(wh), share_limit)


def audit_orphans(wh) -> DataFrame:
    return orphan_report(_tables(wh))


def audit_link_attributes(wh) -> DataFrame:
    return link_report(_tables(wh))


def audit_dependency(wh) -> DataFrame:
    return dependency_report(_tables(wh))


def audit_key_order(wh) -> DataFrame:
    return key_order_report(_tables(wh))


def repeated_fact_keys(wh) -> DataFrame:
    """Each key triple that occurs more than once in either fact, with its count."""
    t = _tables(wh)
    parts = [Q.repeated_keys(t[name], FACT_KEY).select(F.lit(name).alias("table_name"), *FACT_KEY,
                                                     F.col("n").cast("bigint").alias("n"))
             for name in ("fct_queimada", "fct_clima")]
    return parts[0].unionByName(parts[1])


def repeated_keys(wh) -> DataFrame:
    """Every repeated key value of the seven tables: its columns, its values as one text (NULL written out) and its count."""
    t = _tables(wh)
    parts = [Q.repeated_keys(t[name], key).select(
        F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("column_name"),
        F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in key]).alias("key_value"),
        F.col("n").cast("bigint").alias("n")) for name, key in UNIQUE_KEYS]
    return reduce(DataFrame.unionByName, parts)


def missing_dimension_keys(wh) -> DataFrame:
    """Each distinct fact key value that its dimension lacks."""
    t = _tables(wh)
    parts = [missing_keys(t[fact], fk, t[dim], key).select(
        F.lit(fact).alias("table_name"), F.lit(fk).alias("column_name"), F.col(fk).cast("int").alias("missing_key"))
        for fact, fk, dim, key, _ in COVERAGE]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------- schema

SCHEMA_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("observed_type", T.StringType()),
    T.StructField("passed", T.BooleanType()),
])


def schema_rows(tables: Mapping[str, DataFrame],
                declared: Mapping[str, T.StructType] = WAREHOUSE_SCHEMAS) -> list[tuple]:
    """(table, column, expected, observed, passed) for declared or present columns."""
    rows = []
    for t, schema in declared.items():
        want = {f.name: f.dataType.simpleString() for f in schema.fields}
        have = {f.name: f.dataType.simpleString() for f in tables[t].schema.fields} if t in tables else {}
        for c in [*want, *[c for c in have if c not in want]]:
            e, o = want.get(c), have.get(c)
            rows.append((t, c, e, o, e is not None and o is not None and e == o))
    return rows


def audit_schema(wh) -> DataFrame:
    tables = _tables(wh)
    return _spark(tables).createDataFrame(schema_rows(tables), SCHEMA_REPORT)


def warehouse_audit(wh, limits=None, share_limits=None, minimums=None, duplicate_share: float = 0.005) -> DataFrame:
    """Every table, relationship and coverage rule in one report, gated on schema.

    A table whose columns or types differ from the declared schema gets one
    ``schema`` row instead of its other rules; rules that relate it to
    another table are skipped as well.
    """
    tables = _tables(wh)
    spark = _spark(tables)
    bad: dict[str, int] = {}
    for t, _c, _e, _o, ok in schema_rows(tables):
        if not ok:
            bad[t] = bad.get(t, 0) + 1
    good = {t for t in WAREHOUSE_TABLES if t not in bad}
    # A relationship rule belongs to its child table; it still runs when the
    # parent's schema is off, as long as the parent's key column is there.
    refs = [r for r in REFERENCES if r[0] in good and _has(tables[r[2]], [r[3]])]
    parts = [
        _scalar_report(tables, [row_count_rules(limits), null_rules(share_limits), range_rules(), domain_rules(),
                                row_rules(), distinct_rules(minimums), null_fk_rules(refs)], only=good),
        duplicate_report(tables, duplicate_share, only=good),
        *[Q.dangling(tables[c], c, fk, tables[p], pk) for c, fk, p, pk, _ in refs],
        link_report(tables, only=good),
        dependency_report(tables, only=good),
        key_order_report(tables, only=good),
    ]
    if bad:
        parts.append(spark.createDataFrame(
            [(t, "schema", "*", float(n), "= 0", False) for t, n in bad.items()], Q.REPORT_SCHEMA))
    return Q.union_reports(spark, parts)


# -------------------------------------------------------- other audit jobs

TIME_SPAN = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("first_ts", T.TimestampNTZType()),
    T.StructField("last_ts", T.TimestampNTZType()),
    T.StructField("span_days", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def audit_time_span(wh, min_days: int = 365, max_days: int = 10_950) -> DataFrame:
    """First and last timestamp of the date dimension and the whole days between."""
    d = _tables(wh)["dim_data"]
    agg = d.agg(F.min("date_time_iso").alias("first_ts"), F.max("date_time_iso").alias("last_ts"))
    span = whole_days(F.col("first_ts"), F.col("last_ts"))
    return agg.select(
        F.lit("dim_data").alias("table_name"), F.lit("date_time_iso").alias("column_name"),
        "first_ts", "last_ts", span.alias("span_days"),
        F.coalesce(span.between(min_days, max_days), F.lit(False)).alias("passed"),
    )


def profile_columns(wh, names: tuple[str, ...] = ("fct_queimada", "fct_clima")) -> DataFrame:
    """Count, NULL count, min, max and mean of every column, one scan per table."""
    tables = _tables(wh)
    parts = []
    for t in names:
        df = tables[t]
        cols = df.columns
        exprs = [F.count(F.lit(1)).alias("_n")]
        for i, c in enumerate(cols):
            v = F.col(c).cast("double")
            exprs += [F.count_if(F.col(c).isNull()).alias(f"_z{i}"), F.min(v).alias(f"_lo{i}"),
                      F.max(v).alias(f"_hi{i}"), F.avg(v).alias(f"_m{i}")]
        agg = df.agg(*exprs)
        rows = [F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                         F.col("_n").cast("bigint").alias("n"), F.col(f"_z{i}").cast("bigint").alias("n_null"),
                         F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"),
                         F.col(f"_m{i}").alias("mean_value"))
                for i, c in enumerate(cols)]
        parts.append(agg.select(F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def largest_gap(timestamps: DataFrame, column: str) -> DataFrame:
    """Distinct timestamps, the largest gap between consecutive ones and its ends.

    Timestamps are numbered in order with range partitioning (no
    single-partition window), and each is joined to its successor by
    position.  Ties go to the earliest pair.
    """
    ts = timestamps.select(F.col(column).alias("_ts")).where(F.col("_ts").isNotNull()).distinct()
    numbered = dense_keys(ts, ["_ts"], "_pos")
    following = numbered.select((F.col("_pos") - 1).alias("_pos"), F.col("_ts").alias("_next"))
    pairs = numbered.join(following, "_pos", "left")
    gap = whole_seconds(F.col("_ts"), F.col("_next"))
    candidate = F.when(F.col("_next").isNotNull(),
                       F.struct((-gap).alias("neg"), F.col("_ts").alias("s"), F.col("_next").alias("e")))
    best = pairs.agg(F.count(F.lit(1)).alias("n_timestamps"), F.min(candidate).alias("_b"))
    return best.select(
        F.col("n_timestamps").cast("bigint"), (-F.col("_b.neg")).cast("bigint").alias("max_gap_seconds"),
        F.col("_b.s").alias("gap_start"), F.col("_b.e").alias("gap_end"))


def temporal_gaps(fires_clean: DataFrame, weather_clean: DataFrame) -> DataFrame:
    """Largest gap between consecutive distinct timestamps of each cleaned source."""
    f = largest_gap(fires_clean, "data_hora").select(F.lit("fire_detections").alias("source"), "*")
    w = largest_gap(weather_clean, "data_hora").select(F.lit("weather_readings").alias("source"), "*")
    return f.unionByName(w)


def shared_date_keys(wh) -> DataFrame:
    """Date keys found in both facts and their share of the fire fact's keys."""
    t = _tables(wh)
    s = intersect_share(t["fct_queimada"], t["fct_clima"], "id_data")
    return s.select(F.col("n_a").alias("n_fire"), F.col("n_b").alias("n_weather"), "n_shared",
                    F.col("share_of_a").alias("share_of_fire"))


COVERAGE = [
    ("fct_queimada", "id_data", "dim_data", "id_data", 1.0),
    ("fct_queimada", "id_local", "dim_local_queimada", "id_local", 1.0),
    ("fct_clima", "id_data", "dim_data", "id_data", 0.95),
    ("fct_clima", "id_local", "dim_local_clima", "id_local", 0.95),
]


def missing_keys(fact: DataFrame, fk: str, dim: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL foreign key values absent from the dimension."""
    vals = fact.select(F.col(fk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    return vals.join(dim.select(F.col(key).alias("_k")), F.col(fk) == F.col("_k"), "left_anti")


def dimension_coverage(wh, minimums: Mapping[str, float] | None = None) -> DataFrame:
    """Distinct fact keys missing from their dimensions, and the covered share."""
    t = _tables(wh)
    parts = []
    for fact, fk, dim, key, default_min in COVERAGE:
        minimum = (minimums or {}).get(fact, default_min)
        vals = t[fact].select(F.col(fk).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        keys = t[dim].select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(1))
        j = vals.join(keys, F.col("_v") == F.col("_k"), "left")
        agg = j.agg(F.count(F.lit(1)).alias("n_distinct"), F.count_if(F.col("_hit").isNull()).alias("n_missing"))
        cov = F.when(F.col("n_distinct") > 0, 1 - F.col("n_missing") / F.col("n_distinct")).otherwise(F.lit(1.0))
        parts.append(agg.select(
            F.lit(fact).alias("table_name"), F.lit(fk).alias("column_name"),
            F.col("n_distinct").cast("bigint"), F.col("n_missing").cast("bigint"), cov.alias("coverage"),
            (cov >= F.lit(minimum)).alias("passed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RAW_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("observed", T.LongType()),
])


def _unreadable(c: str):
    from firecube.functions.text import parse_int_code

    return F.col(c).isNotNull() & parse_int_code(c).isNull()


def raw_input_validation(fires: DataFrame, weather: DataFrame) -> DataFrame:
    """NULLs, sentinels, unreadable codes, rows cleaning drops and exact repeats."""
    def one(df, table, schema, sentinels, dropped_label, dropped):
        checks = [("null", c, F.count_if(F.col(c).isNull())) for c in schema.fieldNames()]
        checks += [("sentinel", c, F.count_if(F.col(c) == -999)) for c in sentinels]
        checks += [("unreadable", "id_municipio", F.count_if(_unreadable("id_municipio"))),
                   ("dropped", dropped_label, F.count_if(dropped))]
        agg = df.agg(*[e.alias(f"_o{i}") for i, (_, _, e) in enumerate(checks)])
        rows = [F.struct(F.lit(table).alias("table_name"), F.lit(k).alias("check_name"),
                         F.lit(c).alias("column_name"), F.col(f"_o{i}").cast("bigint").alias("observed"))
                for i, (k, c, _) in enumerate(checks)]
        scalar = agg.select(F.inline(F.array(*rows)))
        repeats = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
                   .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("observed"))
                   .select(F.lit(table).alias("table_name"), F.lit("repeated").alias("check_name"),
                           F.lit("*").alias("column_name"), "observed"))
        return scalar.unionByName(repeats)

    f = one(fires, "fire_detections", RAW_FIRES,
            ["dias_sem_chuva", "precipitacao", "risco_fogo", "potencia_radiativa_fogo"],
            "bioma", F.col("bioma").isNull())
    w = one(weather, "weather_readings", RAW_WEATHER, [], "sigla_uf,id_municipio",
            F.col("sigla_uf").isNull() | F.col("id_municipio").isNull())
    return f.unionByName(w)


def earliest_fire_timestamps(wh, n: int = 10_000) -> DataFrame:
    """The n earliest distinct detection times of the fire fact, numbered from 1.

    A top-n: each partition keeps its n smallest before the merge, so only
    n rows per partition move.
    """
    t = _tables(wh)
    ts = (t["fct_queimada"].select("id_data").distinct()
          .join(t["dim_data"].select("id_data", "date_time_iso"), "id_data")
          .select("date_time_iso").distinct())
    first = top_n(ts, n, ["date_time_iso"])
    numbered = dense_keys(first, ["date_time_iso"], "_p", partitions=1)
    return numbered.select((F.col("_p") + 1).cast("int").alias("posicao"), "date_time_iso")
