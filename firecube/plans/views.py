"""Stored OLAP results ("materialized views") and the daily refresh.

Each result is written to a fresh folder and then the catalog name is moved
to it, so a reader by name never sees a half-written result and a failed
refresh leaves the previous version in place.  Running again replaces each
result wholly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from firecube.plans import olap
from firecube.plans.maintenance import publish
from firecube.plans.warehouse import Warehouse, run_build
from firecube.sources.spec import BuildSpec

# Stored name -> query, in refresh order.
VIEWS = {
    "cube_bioma_risco_fogo_mat": olap.cube_fire_risk,
    "rollup_avg_precipitacao_mat": olap.rollup_precipitation,
    "drilldown_count_local_mat": olap.drill_down_fire_counts,
    "pivot_query_potencia_mes_uf_mat": olap.pivot_fire_power,
    "slice_precipitacao_estado_mes_setembro_mat": olap.slice_september_rain,
    "slice_seca_norte_clima_mat": olap.dice_air_quality,
    "drill_across_umidade_potencia_mat": olap.drill_across_humidity_power,
    "drill_across_horario_mat": olap.drill_across_hourly,
}

VIEW_MANIFEST = T.StructType([
    T.StructField("view_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def materialize_views(spark: SparkSession, wh: Warehouse, root: str, database: str | None = None) -> DataFrame:
    """Store the eight results as catalog tables whose files live under ``root``."""
    version = uuid.uuid4().hex[:12]
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    counts = []
    for name, query in VIEWS.items():
        location = f"{root.rstrip('/')}/{name}/v_{version}"
        query(wh).write.mode("overwrite").parquet(location)
        full = f"{database}.{name}" if database else name
        counts.append((name, publish(spark, full, location).count()))
    return spark.createDataFrame(counts, VIEW_MANIFEST)


def daily_refresh(spark: SparkSession, spec: BuildSpec, views_root: str, manifest: str | None = None,
                  database: str | None = None) -> DataFrame:
    """Full rebuild, then refresh of the stored results from the new tables.

    A failed build raises before any stored result is touched.
    """
    built = run_build(spark, spec, manifest)
    wh = Warehouse.from_tables({name: spark.read.parquet(s.location) if s.format == "parquet"
                                else spark.table(s.location) for name, s in spec.sinks.items()})
    views = materialize_views(spark, wh, views_root, database).withColumnRenamed("view_name", "table_name")
    return built.unionByName(views)
