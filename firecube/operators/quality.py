"""Data-quality rules that run as Spark jobs and return a report.

Every rule yields report rows ``table_name, check_name, column_name,
observed, threshold, passed``.  Rules that are plain aggregates of one table
(counts of NULLs, out-of-range values, rows breaking a predicate, distinct
counts) are evaluated together in a single scan of that table.  Rules that
need a join or a grouping (duplicates, orphans, dependencies, key order)
each run as their own aggregate; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firecube.operators.keys import dense_keys

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("observed", T.DoubleType()),
    T.StructField("threshold", T.StringType()),
    T.StructField("passed", T.BooleanType()),
])


@dataclass(frozen=True)
class Limit:
    """Inclusive bounds on an observed value; ``None`` leaves a side open.
    ``always`` makes the rule informative only."""

    low: float | None = None
    high: float | None = None
    always: bool = False

    @classmethod
    def exactly(cls, v: float) -> "Limit":
        return cls(v, v)

    @classmethod
    def at_most(cls, v: float) -> "Limit":
        return cls(None, v)

    @classmethod
    def at_least(cls, v: float) -> "Limit":
        return cls(v, None)

    def text(self) -> str:
        if self.always:
            return "any"
        if self.low is not None and self.low == self.high:
            return f"= {_num(self.low)}"
        if self.low is not None and self.high is not None:
            return f"between {_num(self.low)} and {_num(self.high)}"
        if self.high is not None:
            return f"<= {_num(self.high)}"
        if self.low is not None:
            return f">= {_num(self.low)}"
        return "any"

    def passes(self, observed: Column) -> Column:
        if self.always:
            return F.lit(True)
        ok = F.lit(True)
        if self.low is not None:
            ok = ok & (observed >= F.lit(float(self.low)))
        if self.high is not None:
            ok = ok & (observed <= F.lit(float(self.high)))
        return F.coalesce(ok, F.lit(False))


def _num(v: float) -> str:
    return str(int(v)) if float(v).is_integer() else repr(float(v))


ZERO = Limit.exactly(0)


@dataclass(frozen=True)
class ScalarRule:
    """A rule whose observed value is one aggregate expression over the table."""

    check: str
    column: str
    observed: Column
    limit: Limit = ZERO


@dataclass
class TableRules:
    """The scalar rules of one table, evaluated in one scan."""

    table: str
    rules: list[ScalarRule] = field(default_factory=list)

    def report(self, df: DataFrame) -> DataFrame:
        if not self.rules:
            return _empty(df.sparkSession)
        agg = df.agg(*[r.observed.cast("double").alias(f"_o{i}") for i, r in enumerate(self.rules)])
        rows = [
            F.struct(
                F.lit(self.table).alias("table_name"),
                F.lit(r.check).alias("check_name"),
                F.lit(r.column).alias("column_name"),
                F.col(f"_o{i}").alias("observed"),
                F.lit(r.limit.text()).alias("threshold"),
                r.limit.passes(F.col(f"_o{i}")).alias("passed"),
            )
            for i, r in enumerate(self.rules)
        ]
        return agg.select(F.inline(F.array(*rows)))


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REPORT_SCHEMA)


def report_row(df_one_row: DataFrame, table: str, check: str, column: str, observed: str,
               limit: Limit = ZERO) -> DataFrame:
    """A report row from a one-row frame whose column ``observed`` holds the value."""
    o = F.col(observed).cast("double")
    return df_one_row.select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
        o.alias("observed"), F.lit(limit.text()).alias("threshold"), limit.passes(o).alias("passed"),
    )


def union_reports(spark: SparkSession, parts: Iterable[DataFrame]) -> DataFrame:
    out = _empty(spark)
    for p in parts:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------- scalar rules


def row_count(limit: Limit) -> ScalarRule:
    return ScalarRule("row_count", "*", F.count(F.lit(1)), limit)


def not_null(column: str) -> ScalarRule:
    return ScalarRule("not_null", column, F.count_if(F.col(column).isNull()))


def null_key_rows(columns: Sequence[str]) -> ScalarRule:
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    return ScalarRule("null_key_rows", ",".join(columns), F.count_if(any_null))


def null_share(column: str, limit: float) -> ScalarRule:
    n = F.count(F.lit(1))
    share = F.when(n > 0, F.count_if(F.col(column).isNull()) / n).otherwise(F.lit(0.0))
    return ScalarRule("null_share", column, share, Limit.at_most(limit))


def in_range(column: str, low: float | None = None, high: float | None = None) -> ScalarRule:
    """Non-NULL values outside [low, high]; NULL passes."""
    c = F.col(column)
    outside = F.lit(False)
    if low is not None:
        outside = outside | (c < F.lit(low))
    if high is not None:
        outside = outside | (c > F.lit(high))
    return ScalarRule("range", column, F.count_if(c.isNotNull() & outside))


def in_domain(column: str, values: Sequence) -> ScalarRule:
    """Non-NULL values outside an allowed set; comparison is exact."""
    c = F.col(column)
    return ScalarRule("domain", column, F.count_if(c.isNotNull() & ~c.isin(list(values))))


def required_values(column: str, values: Sequence) -> ScalarRule:
    """How many of the required values never occur."""
    c = F.col(column)
    seen = F.count_distinct(F.when(c.isin(list(values)), c))
    return ScalarRule("required_values", column, F.lit(len(set(values))) - seen)


def row_rule(column_label: str, holds: Column) -> ScalarRule:
    """Rows for which ``holds`` is false or NULL."""
    return ScalarRule("row_rule", column_label, F.count_if(~F.coalesce(holds, F.lit(False))))


def distinct_min(column: str, minimum: int) -> ScalarRule:
    return ScalarRule("distinct_min", column, F.count_distinct(F.col(column)), Limit.at_least(minimum))


def key_negative(key: str) -> ScalarRule:
    return ScalarRule("key_negative", key, F.count_if(F.col(key) < 0))


# -------------------------------------------------------- grouped rules


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every key value that occurs more than once, with its count (NULL equal to NULL)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def duplicates(df: DataFrame, table: str, keys: Sequence[str], share_limit: float | None = None) -> DataFrame:
    """Rows minus distinct key values; as a share of rows when ``share_limit`` is given.

    The whole table counts: grouping combines map-side, so no size cap is needed.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_key.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("_extra"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
    )
    label = ",".join(keys)
    if share_limit is None:
        return report_row(agg, table, "duplicates", label, "_extra")
    shared = agg.withColumn("_share", F.when(F.col("_rows") > 0, F.col("_extra") / F.col("_rows")).otherwise(0.0))
    return report_row(shared, table, "duplicate_share", label, "_share", Limit.at_most(share_limit))


def null_fk(fk: str, nullable: bool = False) -> ScalarRule:
    """NULL foreign keys; for a nullable bridge column the rule only reports."""
    return ScalarRule("null_fk", fk, F.count_if(F.col(fk).isNull()), Limit(always=True) if nullable else ZERO)


def dangling(child: DataFrame, child_table: str, fk: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL foreign keys with no parent row (an anti join, so a repeated
    parent key does not matter).  Keys are counted first, so a frequent one
    moves once, not with each of its rows."""
    keys = parent.select(F.col(parent_key).alias("_pk"))
    missing = (
        child.select(F.col(fk).alias("_fk")).where(F.col("_fk").isNotNull())
        .groupBy("_fk").agg(F.count(F.lit(1)).alias("_n"))
        .join(keys, F.col("_fk") == F.col("_pk"), "left_anti")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_o"))
    )
    return report_row(missing, child_table, "dangling_fk", fk, "_o")


def orphans(child: DataFrame, child_table: str, fk: str, parent: DataFrame, parent_key: str,
            nullable: bool = False) -> DataFrame:
    """Two rows: non-NULL foreign keys with no parent, and NULL foreign keys."""
    nulls = TableRules(child_table, [null_fk(fk, nullable)]).report(child)
    return dangling(child, child_table, fk, parent, parent_key).unionByName(nulls)


def link_agrees(child: DataFrame, child_table: str, bridge: str, parent: DataFrame, parent_key: str,
                columns: Sequence[str]) -> DataFrame:
    """Linked rows whose shared attributes differ (NULL differs from a value)."""
    p = parent.select(F.col(parent_key).alias("_pk"), *[F.col(c).alias(f"_p_{c}") for c in columns])
    j = child.where(F.col(bridge).isNotNull()).join(p, F.col(bridge) == F.col("_pk"))
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    agg = j.agg(F.count_if(differs).alias("_o"))
    return report_row(agg, child_table, "link_agrees", ",".join(columns), "_o")


def dependency(df: DataFrame, table: str, determinant: Sequence[str], dependent: Sequence[str]) -> DataFrame:
    """Determinant values (NULL equal to NULL) with more than one dependent value."""
    per = df.groupBy(*determinant).agg(F.count_distinct(F.struct(*dependent)).alias("_d"))
    agg = per.agg(F.count_if(F.col("_d") > 1).alias("_o"))
    label = f"{','.join(determinant)}->{','.join(dependent)}"
    return report_row(agg, table, "dependency", label, "_o")


def key_checks(df: DataFrame, table: str, key: str, natural_key: Sequence[str]) -> DataFrame:
    """key_negative, key_duplicate and key_order for a dense surrogate key.

    key_order counts rows whose key differs from their 0-based position in
    natural-key order (NULLs first).  Positions come from the range-partitioned
    numbering, never from a single-partition window.
    """
    basic = TableRules(table, [
        key_negative(key),
        ScalarRule("key_duplicate", key, F.count(F.lit(1)) - F.count_distinct(F.col(key))),
    ]).report(df)
    positions = dense_keys(df.select(*natural_key, key), [*natural_key, key], "_pos", cache_input=False)
    order = positions.agg(F.count_if(~F.col(key).eqNullSafe(F.col("_pos"))).alias("_o"))
    return basic.unionByName(report_row(order, table, "key_order", key, "_o"))
