"""Total orders and top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_columns(order: Sequence[str | tuple[str, str] | tuple[str, str, str]]) -> list[Column]:
    """``"c"`` (ascending, NULLs first), ``("c", "desc")`` (NULLs last), or
    ``("c", "desc", "nulls_first")`` with the NULL placement spelled out."""
    cols = []
    for item in order:
        if isinstance(item, str):
            cols.append(F.col(item).asc_nulls_first())
            continue
        name, direction, *nulls = item
        first = (nulls[0] == "nulls_first") if nulls else direction == "asc"
        c = F.col(name)
        if direction == "asc":
            cols.append(c.asc_nulls_first() if first else c.asc_nulls_last())
        else:
            cols.append(c.desc_nulls_first() if first else c.desc_nulls_last())
    return cols


def sort_rows(df: DataFrame, order: Sequence) -> DataFrame:
    """A total order with explicit NULL placement (range-partitioned sort)."""
    return df.orderBy(*order_columns(order))


def top_n(df: DataFrame, n: int, order: Sequence) -> DataFrame:
    """The first ``n`` rows in an order: each partition keeps its own first
    ``n`` before the merge, so only ``n`` rows per partition move."""
    return df.orderBy(*order_columns(order)).limit(n)
