"""Text and value clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_code(text: str | Column) -> Column:
    """The integer written in a text after trimming blanks, else NULL.

    ``' 1234567'`` gives 1234567; ``''``, ``'NA'``, ``'-'``, ``'12a4'`` and
    ``'1.6'`` give NULL instead of failing the job.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))


def sentinel_to_null(value: str | Column, sentinel: float) -> Column:
    """NULL where the value equals the sentinel, the value otherwise."""
    return F.nullif(_col(value), F.lit(sentinel))


def label_concat(*parts: str | Column, sep: str = "/") -> Column:
    """Parts joined by ``sep``; NULL as soon as one part is NULL."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(p))
    return F.concat(*cols)
