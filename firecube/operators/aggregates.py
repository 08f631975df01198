"""Aggregations: decomposable measures, grouping sets, windows over groups,
pivots, semi-additive roll-ups and statistics.

Grouping sets are computed in two phases.  The rows are first aggregated to
the finest grain that any set needs, with partial states (sum and count for
a mean); only that small result is expanded into the sets.  Spark's own
plan would expand every input row once per set before aggregating.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = {"avg", "sum", "count", "count_rows", "min", "max"}


@dataclass(frozen=True)
class Measure:
    """An output column computed by ``kind`` over ``column``.

    ``avg`` is the mean of non-NULL values (NULL when none); ``count`` counts
    non-NULL values; ``count_rows`` counts rows; ``sum``, ``min`` and ``max``
    ignore NULLs.
    """

    name: str
    kind: str
    column: str | None = None

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown measure kind {self.kind!r}")
        if self.kind != "count_rows" and not self.column:
            raise ValueError(f"measure {self.name!r} needs a column")


def mean(name: str, column: str) -> Measure:
    return Measure(name, "avg", column)


def count_rows(name: str) -> Measure:
    return Measure(name, "count_rows")


def _partials(m: Measure, i: int) -> list[Column]:
    c = F.col(m.column) if m.column else None
    if m.kind == "avg":
        return [F.sum(c).alias(f"_s{i}"), F.count(c).alias(f"_c{i}")]
    if m.kind == "sum":
        return [F.sum(c).alias(f"_s{i}")]
    if m.kind == "count":
        return [F.count(c).alias(f"_c{i}")]
    if m.kind == "count_rows":
        return [F.count(F.lit(1)).alias(f"_c{i}")]
    if m.kind == "min":
        return [F.min(c).alias(f"_s{i}")]
    return [F.max(c).alias(f"_s{i}")]


def _finals(m: Measure, i: int) -> Column:
    if m.kind == "avg":
        s, c = F.sum(f"_s{i}"), F.sum(f"_c{i}")
        return F.when(c > 0, s / c).alias(m.name)
    if m.kind == "sum":
        return F.sum(f"_s{i}").alias(m.name)
    if m.kind in ("count", "count_rows"):
        return F.coalesce(F.sum(f"_c{i}"), F.lit(0)).cast("bigint").alias(m.name)
    if m.kind == "min":
        return F.min(f"_s{i}").alias(m.name)
    return F.max(f"_s{i}").alias(m.name)


def _direct(m: Measure) -> Column:
    c = F.col(m.column) if m.column else None
    if m.kind == "avg":
        return F.avg(c).alias(m.name)
    if m.kind == "sum":
        return F.sum(c).alias(m.name)
    if m.kind == "count":
        return F.count(c).alias(m.name)
    if m.kind == "count_rows":
        return F.count(F.lit(1)).alias(m.name)
    if m.kind == "min":
        return F.min(c).alias(m.name)
    return F.max(c).alias(m.name)


def group_aggregate(df: DataFrame, by: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """Grouped (or, with ``by=[]``, global) aggregation of decomposable measures."""
    return df.groupBy(*by).agg(*[_direct(m) for m in measures])


def grouping_sets(df: DataFrame, sets: Sequence[Sequence[str]], measures: Sequence[Measure],
                  columns: Sequence[str] | None = None, grouping_id: str | None = None) -> DataFrame:
    """Aggregate once per grouping set; columns outside a set are NULL.

    ``columns`` fixes the output order of the grouping columns (default: the
    order of first appearance).  ``grouping_id`` names an optional column
    with Spark's ``grouping_id()``, which tells a subtotal NULL from a NULL
    value.
    """
    if columns is None:
        seen: list[str] = []
        for s in sets:
            for c in s:
                if c not in seen:
                    seen.append(c)
        columns = seen
    columns = list(columns)
    partial = df.groupBy(*columns).agg(*[p for i, m in enumerate(measures) for p in _partials(m, i)])
    extra = [F.grouping_id().alias(grouping_id)] if grouping_id else []
    gset = [[F.col(c) for c in s] for s in sets]
    out = partial.groupingSets(gset, *[F.col(c) for c in columns]).agg(
        *[_finals(m, i) for i, m in enumerate(measures)], *extra
    )
    return out


def partition_totals(df: DataFrame, levels: dict[str, Sequence[str]], weight: str | None = None) -> DataFrame:
    """Attach whole-group totals at several levels.

    ``levels`` maps an output column to the columns of its group.  The frame
    should already be aggregated (``weight`` names its row-count column);
    the windows then run over the small aggregate, never over raw facts.
    """
    out = df
    for name, keys in levels.items():
        w = Window.partitionBy(*keys)
        value = F.sum(weight) if weight else F.count(F.lit(1))
        out = out.withColumn(name, value.over(w).cast("bigint"))
    return out


def pivot_wide(df: DataFrame, rows: Sequence[str], pivot: str, values: Sequence, measure: Column,
               names: Sequence[str] | None = None) -> DataFrame:
    """One row per ``rows`` value, one column per pivot value.

    ``values`` must be given, so Spark does not run a job to discover them
    and the output schema is fixed; ``names`` renames the pivot columns.
    """
    out = df.groupBy(*rows).pivot(pivot, list(values)).agg(measure)
    if names:
        out = out.select(*rows, *[F.col(f"`{v}`").alias(n) for v, n in zip(map(str, values), names)])
    return out


def semi_additive(df: DataFrame, entity: Sequence[str], by: Sequence[str], value: str,
                  time_rule: str, space_rule: str, out: str, n_out: str | None = None,
                  time_col: str | None = None) -> DataFrame:
    """Aggregate over time within each entity, then across entities.

    Step one groups by ``entity + by`` with ``time_rule`` (sum, max, min or
    last, the reading at the latest ``time_col`` with a value); step two groups by ``by`` with ``space_rule`` (avg, sum, max or
    min) over the non-NULL step-one values.  ``n_out`` counts the entities
    with a non-NULL step-one value.
    """
    c = F.col(value)
    if time_rule == "sum":
        step = F.sum(c)
    elif time_rule == "max":
        step = F.max(c)
    elif time_rule == "min":
        step = F.min(c)
    elif time_rule == "last":
        if not time_col:
            raise ValueError("the 'last' rule needs time_col")
        step = F.max_by(c, F.when(c.isNotNull(), F.col(time_col)))
    else:
        raise ValueError(f"unknown time rule {time_rule!r}")
    first = df.groupBy(*entity, *by).agg(step.alias("_v"))
    space = {"avg": F.avg, "sum": F.sum, "max": F.max, "min": F.min}[space_rule]
    aggs = [space("_v").alias(out)]
    if n_out:
        aggs.append(F.count("_v").alias(n_out))
    return first.groupBy(*by).agg(*aggs)


# Tolerances of the circular mean: a resultant shorter than this share of
# the sample size has no direction, and a mean this close to 360 is 0.
CIRCULAR_EPS = 1e-9


def circular_stats(df: DataFrame, by: Sequence[str], angle: str, n_out: str = "n",
                   mean_out: str = "direcao_circular", mode_out: str = "direcao_moda") -> DataFrame:
    """Circular mean and mode of angles in degrees, per group.

    The mean is ``atan2(sum sin, sum cos)`` in [0, 360), NULL when the
    resultant is shorter than ``1e-9 * n`` (e.g. 90 and 270).  The mode is
    the most frequent value, the smallest on ties.
    """
    if not by:
        raise ValueError("circular_stats needs at least one grouping column")
    # One row per group and value; everything else follows from these counts.
    freq = df.where(F.col(angle).isNotNull()).groupBy(*by, angle).agg(F.count(F.lit(1)).alias("_f"))
    rad = F.radians(F.col(angle))
    sums = freq.groupBy(*by).agg(
        F.sum("_f").alias(n_out),
        F.sum(F.col("_f") * F.sin(rad)).alias("_s"),
        F.sum(F.col("_f") * F.cos(rad)).alias("_c"),
        F.max(F.struct(F.col("_f"), (-F.col(angle).cast("double")).alias("_neg"))).alias("_b"),
    )
    deg = F.pmod(F.degrees(F.atan2(F.col("_s"), F.col("_c"))), F.lit(360.0))
    deg = F.when(F.abs(deg - 360.0) < CIRCULAR_EPS, F.lit(0.0)).otherwise(deg)
    length = F.sqrt(F.col("_s") * F.col("_s") + F.col("_c") * F.col("_c"))
    return sums.select(
        *by, F.col(n_out),
        F.when(length >= F.lit(CIRCULAR_EPS) * F.col(n_out), deg).alias(mean_out),
        (-F.col("_b._neg")).cast("double").alias(mode_out),
    )


def correlation(x: str, y: str) -> Column:
    """Aggregate ``(n, correlacao)``: complete pairs and their sample Pearson correlation.

    NULL when fewer than two pairs or either variable is constant (min equal
    to max), instead of a division by zero.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    a, b = F.when(both, F.col(x)), F.when(both, F.col(y))
    n, va, vb = F.count_if(both), F.var_samp(a), F.var_samp(b)
    ok = (n >= 2) & (F.min(a) < F.max(a)) & (F.min(b) < F.max(b)) & (va > 0) & (vb > 0)
    # Rounding can push |r| a hair above 1.
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.covar_samp(a, b) / F.sqrt(va * vb)))
    return F.struct(n.alias("n"), F.when(ok, r).alias("correlacao"))


def pearson(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """``correlation`` of two columns per group, for groups with a complete pair."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return pairs.groupBy(*by).agg(correlation(x, y).alias("_r")).select(*by, "_r.n", "_r.correlacao")


def group_moments(df: DataFrame, by: Sequence[str], x: str) -> DataFrame:
    """Per group: count, mean, sum of squared deviations, minimum and maximum
    of the non-NULL values of ``x``.  An aggregate that combines map-side, so a
    hot group is reduced to one row before any shuffle."""
    v = F.col(x)
    return df.where(v.isNotNull()).groupBy(*by).agg(
        F.count(v).alias("_n"), F.avg(v).alias("_mean"), (F.var_pop(v) * F.count(v)).alias("_m2"),
        F.min(v).alias("_lo"), F.max(v).alias("_hi"),
    )


def pearson_of_groups(groups: DataFrame, y: str) -> DataFrame:
    """Pearson correlation of (x, y) pairs given as groups of ``group_moments``
    columns, each group paired with one value of ``y``.

    Every group shares one ``y``, so the covariance over rows follows from sums
    over groups that are centred on the overall means.  The means are a scalar
    subquery of the same plan; no job runs before the result is asked for.
    """
    g = groups.where(F.col(y).isNotNull())
    means = g.agg(F.struct((F.sum(F.col("_n") * F.col("_mean")) / F.sum("_n")).alias("x"),
                           (F.sum(F.col("_n") * F.col(y)) / F.sum("_n")).alias("y")).alias("m"))
    centred = g.withColumn("_m", means.scalar())
    dx, dy = F.col("_mean") - F.col("_m.x"), F.col(y) - F.col("_m.y")
    sums = centred.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n"),
        F.sum(F.col("_n") * dx * dy).alias("_cxy"),
        F.sum(F.col("_m2") + F.col("_n") * dx * dx).alias("_mxx"),
        F.sum(F.col("_n") * dy * dy).alias("_myy"),
        ((F.min("_lo") < F.max("_hi")) & (F.min(y) < F.max(y))).alias("_vary"),
    )
    ok = (F.col("n") >= 2) & F.col("_vary") & (F.col("_mxx") > 0) & (F.col("_myy") > 0)
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_cxy") / F.sqrt(F.col("_mxx") * F.col("_myy"))))
    return sums.select("n", F.when(ok, r).alias("correlacao"))
