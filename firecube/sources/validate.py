"""Schema checks on inputs before a job uses them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """An input lacks a required column or has it with another type."""


def require_columns(df: DataFrame, schema: T.StructType, what: str) -> None:
    """Raise unless ``df`` has every field of ``schema`` with its exact type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {have[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
