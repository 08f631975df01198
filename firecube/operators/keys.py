"""Dense, ordered surrogate keys without a single-partition window.

A global ``row_number()`` with no ``PARTITION BY`` makes Spark move the whole
table into one task.  Here the distinct members are range-partitioned on the
natural key (after ``distinct`` every key is unique, so the ranges are even
whatever the skew of the source), sorted inside each partition, and numbered
locally with ``monotonically_increasing_id``.  The numbered rows are written
once as a staging table in the shared checkpoint folder, which fixes the
numbering for every later use and survives the loss of an executor.  Per-partition counts form a table with one row per
partition, a size bounded by the partition count; their running sums are the
offsets that turn local numbers into the global 0-based rank.  Partitions are
sized by adaptive execution unless a count is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firecube.session import new_work_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def natural_order(columns: Sequence[str]) -> list[Column]:
    """Ascending order with NULLs first, the order keys are assigned in."""
    return [F.col(c).asc_nulls_first() for c in columns]


def dense_keys(members: DataFrame, order_by: Sequence[str], key: str,
               partitions: int | None = None, cache_input: bool = True) -> DataFrame:
    """Number the distinct rows of ``members`` 0, 1, 2, ... in ``order_by`` order.

    ``members`` must already be distinct on ``order_by``.  The key column is
    an ``int`` placed first; ties cannot occur because the natural key is
    unique.  The numbering is materialized as a staging table, so using the
    result twice gives the same keys.  ``cache_input=False`` reads the
    members twice instead of keeping them, which is cheaper when they are a
    plain scan rather than an aggregate.
    """
    spark = members.sparkSession
    order = natural_order(order_by)
    staging = new_work_dir(spark, "keys")
    # The range partitioner samples its input before the shuffle reads it;
    # keeping the members for the two passes avoids computing them twice.
    kept = members.persist(StorageLevel.MEMORY_AND_DISK) if cache_input else members
    try:
        # Without an explicit count, adaptive execution merges neighbouring
        # ranges into partitions of the advisory size; merged partitions keep
        # their order, so the local numbering stays in natural order.
        ranged = kept.repartitionByRange(partitions, *order) if partitions else kept.repartitionByRange(*order)
        (
            ranged
            .sortWithinPartitions(*order)
            .withColumn("_mid", F.monotonically_increasing_id())
            .write.mode("errorifexists").parquet(staging)
        )
    finally:
        if cache_input:
            kept.unpersist()
    numbered = spark.read.parquet(staging)
    part = F.shiftrightunsigned(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOCAL_BITS)
    # One row per partition: a table whose size is bounded by ``n``.
    offsets = (
        numbered.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    keyed = (
        numbered.withColumn("_part", part)
        .withColumn("_local", local)
        .join(F.broadcast(offsets), "_part")
        .withColumn(key, (F.col("_offset") + F.col("_local")).cast("int"))
    )
    return keyed.select(key, *[c for c in members.columns])


def append_keys(existing: DataFrame, candidates: DataFrame, natural_key: Sequence[str],
                key: str, null_safe: bool = True, partitions: int | None = None) -> DataFrame:
    """New members of a dimension, keyed above the existing maximum.

    ``candidates`` holds natural keys (plus any attributes); those already in
    ``existing`` are dropped (NULL equal to NULL when ``null_safe``), the rest
    are numbered in natural order starting at ``max(key) + 1``, or at 0 when
    the dimension is empty.  Old keys never change, and numbering happens
    after the anti join, so the keys stay dense.
    """
    nk = list(natural_key)
    if null_safe:
        cond = [candidates[c].eqNullSafe(existing[c]) for c in nk]
    else:
        cond = [candidates[c] == existing[c] for c in nk]
    fresh = candidates.join(existing.select(*nk), cond, "left_anti")
    numbered = dense_keys(fresh, nk, "_rank0", partitions)
    # The current maximum key is a single number, read once on the driver.
    top = existing.agg(F.max(key).alias("_top")).first()["_top"]
    start = 0 if top is None else int(top) + 1
    return numbered.withColumn(key, (F.lit(start) + F.col("_rank0")).cast("int")).drop("_rank0")
