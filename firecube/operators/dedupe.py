"""Row deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nulls_last_key(columns: Sequence[str]) -> Column:
    # Struct comparison goes field by field; the leading flag of each pair
    # sorts NULLs after every value.
    fields = []
    for i, c in enumerate(columns):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return F.struct(*fields)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first by ``order_by`` ascending with NULLs last.

    Keys compare NULL equal to NULL.  Implemented as an aggregate of
    ``min(struct(...))``, so Spark combines map-side before the shuffle and a
    hot key never gathers all of its rows in one task.  ``keep`` lists the
    non-key columns to return; by default the ``order_by`` columns.  Columns
    in ``keep`` that are not in ``order_by`` come from the same winning row.
    """
    keys = list(keys)
    order_by = list(order_by)
    keep = list(keep) if keep is not None else order_by
    extra = [c for c in keep if c not in order_by]
    ranking = order_by + extra
    best = F.min(_nulls_last_key(ranking)).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(
        *keys, *[F.col(f"_best._v{ranking.index(c)}").alias(c) for c in keep]
    )
