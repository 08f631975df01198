"""Screening a fire delivery before it is merged.

Rows with a value that the warehouse's audit would object to are held back
with the names of their faulty columns; all others form a delivery that can be merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firecube.functions.text import parse_int_code
from firecube.plans.audits import BIOMES, RANGES
from firecube.plans.cleaning import MISSING_SENTINEL
from firecube.plans.schemas import RAW_FIRES

REQUIRED = ["data_hora", "bioma", "sigla_uf", "latitude", "longitude"]
# Columns in which the sentinel for missing values is no fault.
MAY_BE_MISSING = ["dias_sem_chuva", "risco_fogo"]


def faults() -> dict[str, Column]:
    """Whether each column's value is faulty; never NULL.  NaN lies outside every range."""
    found = {c: F.col(c).isNull() for c in REQUIRED}
    found["id_municipio"] = parse_int_code("id_municipio").isNull()
    found["sigla_uf"] |= F.char_length("sigla_uf") != 2
    found["bioma"] |= ~F.col("bioma").isin(BIOMES)
    for c, low, high in RANGES["dim_local_queimada"] + RANGES["fct_queimada"]:
        outside = F.isnan(c) | (F.col(c) < low)
        if high is not None:
            outside |= F.col(c) > high
        if c in MAY_BE_MISSING:
            outside &= F.col(c) != MISSING_SENTINEL
        found[c] = found.get(c, F.lit(False)) | outside
    return {c: F.coalesce(fault, F.lit(False)) for c, fault in found.items()}


def screen_delivery(delivery: DataFrame) -> DataFrame:
    """``delivery`` with ``falhas``: the names of its faulty columns in table order, or '' for a row to accept."""
    found = faults()
    names = [F.when(found[c], F.lit(c)) for c in RAW_FIRES.fieldNames() if c in found]
    return delivery.select(*RAW_FIRES.fieldNames(), F.concat_ws(",", *names).alias("falhas"))


def split_delivery(delivery: DataFrame, accepted: str, held_back: str) -> DataFrame:
    """Write the accepted rows (as a delivery) and the held-back ones (with their faults), and return the latter."""
    screened = screen_delivery(delivery)
    screened.where("falhas = ''").drop("falhas").write.mode("errorifexists").parquet(accepted)
    screened.where("falhas <> ''").write.mode("errorifexists").parquet(held_back)
    return delivery.sparkSession.read.schema(screened.schema).parquet(held_back)
