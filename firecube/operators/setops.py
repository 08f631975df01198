"""Set operations over DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping repeats."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """Members of several sources without repeats or NULL rows."""
    return union_all(frames).dropna(how="all").distinct()


def key_intersect(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL keys found in both frames."""
    ka = a.select(*keys).dropna()
    kb = b.select(*keys).dropna()
    return ka.intersect(kb)


def key_except(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL keys of ``a`` that ``b`` lacks (``EXCEPT DISTINCT``)."""
    ka = a.select(*keys).dropna()
    return ka.subtract(b.select(*keys))


def intersect_share(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """One row: distinct keys of each side, shared keys and their share of ``a``.

    Computed in one aggregate over the full outer union of the two key sets,
    so neither side's key list ever reaches the driver.
    """
    ka = a.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_a", F.lit(1))
    kb = b.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_b", F.lit(1))
    both = ka.join(kb, "_k", "full_outer")
    return both.agg(
        F.count("_a").alias("n_a"),
        F.count("_b").alias("n_b"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()).alias("n_shared"),
    ).select(
        "n_a", "n_b", "n_shared",
        F.when(F.col("n_a") > 0, F.col("n_shared") / F.col("n_a")).alias("share_of_a"),
    )
