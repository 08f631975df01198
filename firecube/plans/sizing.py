"""Approximate sizes of the fire data, for planning a build at scale.

Both jobs reduce each natural key to a 64-bit fingerprint first; NULL flags
are hashed beside the values, so NULL equals NULL and a NULL in one column
never collides with a value in another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firecube.plans.schemas import FIRE_POINT

DETECTION_KEY = ["data_hora", "id_municipio", "sigla_uf", "latitude", "longitude", "bioma"]

# Entries of the sketch as a power of two: exact up to 16,384 distinct values
# per group, then within about 1 %.
SKETCH_BITS = 14


def fingerprint(columns: Sequence[str]) -> Column:
    parts: list[Column] = []
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts)


def approx_distinct_points(clean: DataFrame, by: str = "sigla_uf", point: Sequence[str] = FIRE_POINT) -> DataFrame:
    """Estimated distinct points per state, from one theta sketch per state
    that is merged across partitions, and the exact number of rows."""
    fp = clean.select(by, fingerprint(point).alias("_fp"))
    return fp.groupBy(by).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("_fp", SKETCH_BITS)).cast("double").alias("n_pontos"),
        F.count(F.lit(1)).cast("bigint").alias("n_linhas"))


def approx_duplicate_share(clean: DataFrame, key: Sequence[str] = DETECTION_KEY) -> DataFrame:
    """Share of rows whose key repeats, 1 - distinct keys / rows.

    Keys are grouped by fingerprint, so the shuffle carries one 8-byte value
    per key and partition instead of the key; collisions, the only error,
    are negligible below billions of keys.
    """
    per_key = clean.select(fingerprint(key).alias("_fp")).groupBy("_fp").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_linhas"), F.count(F.lit(1)).alias("_d"))
    share = F.when(F.col("n_linhas") > 0, 1 - F.col("_d") / F.col("n_linhas")).otherwise(F.lit(0.0))
    return agg.select(F.col("n_linhas").cast("bigint"), share.alias("partilha_repetida"))
