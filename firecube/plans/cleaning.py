"""Cleaning of the raw fire and weather inputs.

Both steps are a filter plus one projection, so Spark pushes the NULL filter
into the Parquet scan and fuses the rest into the scan's generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecube.functions.text import parse_int_code, sentinel_to_null
from firecube.plans.schemas import RAW_FIRES, RAW_WEATHER
from firecube.sources.validate import require_columns

# Value that marks a missing reading in the fire source.
MISSING_SENTINEL = -999


def clean_fires(raw: DataFrame) -> DataFrame:
    """Typed fire detections.

    Drops rows without a biome; the municipality code becomes the integer in
    its trimmed text (NULL when unreadable); days without rain are truncated
    to a whole number; ``-999`` becomes NULL in days without rain and fire
    risk only.  Repeated rows stay repeated.
    """
    require_columns(raw, RAW_FIRES, "fire detections")
    dry = F.col("dias_sem_chuva").try_cast("bigint")
    return (
        raw.where(F.col("bioma").isNotNull())
        .select(
            *[
                (
                    parse_int_code("id_municipio").alias("id_municipio") if c == "id_municipio"
                    else sentinel_to_null(dry, MISSING_SENTINEL).alias(c) if c == "dias_sem_chuva"
                    else sentinel_to_null("risco_fogo", float(MISSING_SENTINEL)).alias(c) if c == "risco_fogo"
                    else F.col(c)
                )
                for c in RAW_FIRES.fieldNames()
            ]
        )
    )


def clean_weather(raw: DataFrame) -> DataFrame:
    """Typed weather readings.

    Drops rows without a state or a municipality code (as text); the code
    becomes the integer in its trimmed text, so an unreadable code survives
    as NULL.  Measures are kept as delivered.
    """
    require_columns(raw, RAW_WEATHER, "weather readings")
    return (
        raw.where(F.col("sigla_uf").isNotNull() & F.col("id_municipio").isNotNull())
        .select(
            *[
                parse_int_code("id_municipio").alias(c) if c == "id_municipio" else F.col(c)
                for c in RAW_WEATHER.fieldNames()
            ]
        )
    )
