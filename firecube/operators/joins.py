"""Joins of a dimensional model.

Spark chooses between broadcast and shuffle joins from sizes in bytes.  A
broadcast is only requested for tables whose size is fixed by construction,
such as the 24 hours of a day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def cross_grid(spark, **ranges: tuple[int, int]) -> DataFrame:
    """Every combination of integer ranges, e.g. ``hora=(0, 23), minuto=(0, 59)``.

    Built by exploding generated sequences inside one row, not by a join.
    """
    df = spark.range(1).select()
    for name, (lo, hi) in ranges.items():
        df = df.withColumn(name, F.explode(F.sequence(F.lit(lo), F.lit(hi))))
    return df.select(*[F.col(n).cast("int").alias(n) for n in ranges])


def enrich_lookup(df: DataFrame, lookup: DataFrame, on: Mapping[str, str],
                  attributes: Mapping[str, str]) -> DataFrame:
    """Left join ``df`` to a directory with differently named keys.

    ``on`` maps columns of ``df`` to key columns of ``lookup``; ``attributes``
    maps lookup columns to output names.  Unmatched rows stay, with NULL
    attributes.  The lookup must be unique on its key (see ``unique_lookup``).
    """
    renamed = lookup.select(
        *[F.col(rk).alias(f"_k_{lk}") for lk, rk in on.items()],
        *[F.col(src).alias(dst) for src, dst in attributes.items()],
    )
    cond = [df[lk] == renamed[f"_k_{lk}"] for lk in on]
    out = df.join(renamed, cond, "left")
    return out.drop(*[f"_k_{lk}" for lk in on])


def unique_lookup(lookup: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: exact repeats collapse, and conflicting lines keep the
    smallest values, so a lookup can never multiply the rows it enriches."""
    best = F.min(F.struct(*[F.col(v) for v in values])).alias("_v")
    return lookup.groupBy(*key).agg(best).select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])


# Rows whose natural key has a NULL part cannot match with plain equality;
# in a shuffle join they are spread over this many hash buckets instead of
# all landing in the one partition that NULL hashes to.
NULL_KEY_SPREAD = 1024


def null_spread(key: Sequence[str], by: Sequence[str]) -> Column:
    """0 for rows with a whole ``key``; for others a bucket from 1 on, chosen by the columns ``by``."""
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    bucket = F.lit(1) + F.pmod(F.xxhash64(*[F.col(c) for c in by]), F.lit(NULL_KEY_SPREAD))
    return F.when(any_null, bucket).otherwise(F.lit(0)).cast("int")


def key_lookup(df: DataFrame, dim: DataFrame, on: Mapping[str, str | Column], key: str,
               alias: str | None = None, null_safe: bool = False,
               known_small: bool = False, spread: str | None = None) -> DataFrame:
    """Swap natural keys for the dimension's surrogate key (left join).

    ``on`` maps dimension columns to expressions over ``df``.  With plain
    equality a NULL part finds no member and gives a NULL key; ``null_safe``
    matches NULL to NULL instead.  ``known_small`` broadcasts a dimension of
    fixed size; otherwise Spark decides by size.  In a shuffle join, rows with a NULL
    key part carry a spreading salt, so they do not pile up in one task.
    ``spread`` names a column of ``df`` that holds such a salt already (see
    ``null_spread``), so rows laid out by it and the key are not shuffled again.
    """
    out_name = alias or key
    plain = not null_safe and all(isinstance(e, str) for e in on.values())
    if plain:
        cols = list(on.values())
        right = dim.select(F.col(key).alias(f"_lk_key_{out_name}"), *[F.col(d).alias(e) for d, e in on.items()])
        if known_small:
            # Join by name, so the output keeps the left columns.
            out = df.join(F.broadcast(right), cols, "left")
            return out.select(*df.columns, F.col(f"_lk_key_{out_name}").alias(out_name))
        salt = spread or "_lk_salt"
        left = df if spread else df.withColumn(salt, null_spread(cols, df.columns))
        # The dimension side's salt is 0 for every row, written as an
        # expression over a column so that it stays a join key.
        right = right.withColumn(salt, (F.col(f"_lk_key_{out_name}") * F.lit(0)).cast("int"))
        # The salt comes last: Spark sorts fastest by a first key with many values.
        out = left.join(right, [*cols, salt], "left")
        return out.select(*df.columns, F.col(f"_lk_key_{out_name}").alias(out_name))
    tmp = {d: f"_lk_{i}" for i, d in enumerate(on)}
    left = df
    for d, expr in on.items():
        left = left.withColumn(tmp[d], F.col(expr) if isinstance(expr, str) else expr)
    right = dim.select(F.col(key).alias(f"_lk_key_{out_name}"), *[F.col(d).alias(f"_r{tmp[d]}") for d in on])
    if known_small:
        right = F.broadcast(right)
    if null_safe:
        cond = [left[tmp[d]].eqNullSafe(right[f"_r{tmp[d]}"]) for d in on]
    else:
        cond = [left[tmp[d]] == right[f"_r{tmp[d]}"] for d in on]
    out = left.join(right, cond, "left")
    return (
        out.drop(*tmp.values(), *[f"_r{t}" for t in tmp.values()])
        .withColumnRenamed(f"_lk_key_{out_name}", out_name)
    )


def bridge_link(fine: DataFrame, coarse: DataFrame, on: Sequence[str], coarse_key: str,
                bridge: str, known_small: bool = False) -> DataFrame:
    """Give each row of a fine dimension the key of its coarse member, or NULL.

    Plain equality: a NULL part links to nothing.
    """
    return key_lookup(fine, coarse, {c: c for c in on}, coarse_key, alias=bridge,
                      known_small=known_small)


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, Sequence[str]]],
              how: str = "inner") -> DataFrame:
    """Join a fact to the dimensions a query needs.

    ``dims`` holds ``(dimension, key column, attribute columns)``.  Only the
    key and the named attributes of each dimension enter the join, so the scan
    of a wide dimension is pruned.  Inner joins drop facts with NULL or
    dangling keys.  Spark chooses broadcast or sort-merge from table sizes.
    """
    out = fact
    for dim, key, attrs in dims:
        side = dim.select(key, *[a for a in attrs if a != key])
        out = out.join(side, key, how)
    return out


def drill_across(left: DataFrame, right: DataFrame, on: Sequence[str] | Mapping[str, str],
                 how: str = "inner") -> DataFrame:
    """Join two facts already aggregated to a shared grain.

    Each side is aggregated on its own before this join, so no fact row is
    counted twice.  ``on`` maps left grain columns to right ones when their
    names differ (the output keeps the left names); NULL never matches NULL.
    """
    if isinstance(on, Mapping):
        # Give the right keys the left names, so the join is by name and the
        # output has one column per key even when both sides share lineage.
        renamed = right
        for lk, rk in on.items():
            renamed = renamed.withColumnRenamed(rk, lk)
        return left.join(renamed, list(on), how)
    return left.join(right, list(on), how)


def anti_join(df: DataFrame, other: DataFrame, on: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other``."""
    keys = other.select(*on)
    if null_safe:
        cond = [df[c].eqNullSafe(keys[c]) for c in on]
        return df.join(keys, cond, "left_anti")
    return df.join(keys, list(on), "left_anti")
