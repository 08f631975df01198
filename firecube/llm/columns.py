"""Column expressions over texts and arrays, shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firecube.session import new_work_dir

# A word is a run of characters other than ASCII white space.
BLANKS = r"[\x20\x09-\x0D]+"

# Elements that one step of a running total copies at most.
_BLOCK = 256


# Rows of several MB: the writer looks at its memory after each of them, not after
# a hundred, and a reader, which holds whole row groups, gets small ones.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def stage(df: DataFrame, name: str, **options: int) -> DataFrame:
    """Write ``df`` once to the shared folder, with ``options`` of the file format, and read it back.

    Later steps start from the written files, so a lost executor costs only
    the tasks that it was running.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns of ``docs``, and all others in the struct ``_others``.

    So the names that an operator gives its own columns never meet those of its caller.
    """
    others = [F.col(f"`{c.replace('`', '``')}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in used]
    return docs.select(*used, F.struct(F.lit(True).alias("there"), *others).alias("_others"))


def put_back(df: DataFrame, docs: DataFrame, *used: str) -> list[Column]:
    """The columns of ``docs`` in their order, from ``df``, which :func:`set_aside` began."""
    return [df[c] if c in used else df["_others"][f"c{i}"].alias(c) for i, c in enumerate(docs.columns)]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def row_key(*columns: Column) -> Column:
    """A 128-bit key of the given values; rows with the same key hold the same values."""
    parts = [F.coalesce(c.cast("string"), F.lit("\u0000")) for c in columns]
    return F.md5(F.concat_ws("\u0001", *parts))


def running_total(steps: Column) -> Column:
    """Inclusive running sums of an array of numbers.

    Sums run inside blocks first and across block totals afterwards, so long
    arrays cost far less than the square of their length.
    """

    def prefix(values: Column) -> Column:
        return F.aggregate(
            values, F.array().cast("array<bigint>"),
            lambda acc, x: F.concat(acc, F.array(F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0)) + x)))

    def across(blocks: Column) -> Column:
        totals = prefix(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)))
        return let(totals, lambda t: F.flatten(F.transform(
            blocks, lambda b, i: F.transform(b, lambda x: x + F.coalesce(F.get(t, i - 1), F.lit(0))))))

    starts = F.sequence(F.lit(0), F.greatest(F.size(steps) - 1, F.lit(0)), F.lit(_BLOCK))
    return let(F.transform(starts, lambda s: prefix(F.slice(steps, s + 1, F.lit(_BLOCK)))), across)
