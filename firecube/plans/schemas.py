"""Declared schemas of the raw inputs and of the seven warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_FIRES = T.StructType([
    T.StructField("ano", T.LongType()),
    T.StructField("mes", T.LongType()),
    T.StructField("data_hora", T.TimestampNTZType()),
    T.StructField("bioma", T.StringType()),
    T.StructField("sigla_uf", T.StringType()),
    T.StructField("id_municipio", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("satelite", T.StringType()),
    T.StructField("dias_sem_chuva", T.DoubleType()),
    T.StructField("precipitacao", T.DoubleType()),
    T.StructField("risco_fogo", T.DoubleType()),
    T.StructField("potencia_radiativa_fogo", T.DoubleType()),
])

RAW_WEATHER = T.StructType([
    T.StructField("ano", T.LongType()),
    T.StructField("sigla_uf", T.StringType()),
    T.StructField("id_municipio", T.StringType()),
    T.StructField("data_hora", T.TimestampNTZType()),
    T.StructField("co_ppb", T.DoubleType()),
    T.StructField("no2_ppb", T.DoubleType()),
    T.StructField("o3_ppb", T.DoubleType()),
    T.StructField("pm25_ugm3", T.DoubleType()),
    T.StructField("so2_ugm3", T.DoubleType()),
    T.StructField("precipitacao_dia", T.DoubleType()),
    T.StructField("temperatura", T.DoubleType()),
    T.StructField("umidade_relativa", T.DoubleType()),
    T.StructField("vento_direcao", T.LongType()),
    T.StructField("vento_velocidade", T.DoubleType()),
])

RAW_STATES = T.StructType([
    T.StructField("id_uf", T.IntegerType()),
    T.StructField("sigla", T.StringType()),
    T.StructField("nome", T.StringType()),
    T.StructField("regiao", T.StringType()),
])

RAW_MUNICIPALITIES = T.StructType([
    T.StructField("id_municipio", T.IntegerType()),
    T.StructField("nome_municipio", T.StringType()),
])

# Measures of the two facts, in the order that also picks the surviving row
# among rows sharing a key (first ascending, NULLs last).
FIRE_MEASURES = ["precipitacao", "risco_fogo", "potencia_radiativa_fogo", "dias_sem_chuva"]
WEATHER_MEASURES = [
    "temperatura", "umidade_relativa", "vento_velocidade", "vento_direcao",
    "co_ppb", "no2_ppb", "o3_ppb", "pm25_ugm3", "so2_ugm3", "precipitacao_dia",
]

FIRE_POINT = ["id_municipio", "sigla_uf", "bioma", "latitude", "longitude"]
FIRE_POINT_ORDER = ["id_municipio", "sigla_uf", "latitude", "longitude", "bioma"]
WEATHER_PLACE = ["id_municipio", "sigla_uf"]

DIM_DATA = T.StructType([
    T.StructField("id_data", T.IntegerType()),
    T.StructField("date_time_iso", T.TimestampNTZType()),
    T.StructField("dia", T.IntegerType()),
    T.StructField("mes", T.IntegerType()),
    T.StructField("ano", T.IntegerType()),
    T.StructField("semestre", T.IntegerType()),
    T.StructField("trimestre", T.IntegerType()),
    T.StructField("dia_semana", T.IntegerType()),
    T.StructField("dia_ano", T.IntegerType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("semana_ano", T.IntegerType()),
    T.StructField("estacao", T.IntegerType()),
])

DIM_HORARIO_CLIMA = T.StructType([
    T.StructField("id_horario", T.IntegerType()),
    T.StructField("hora", T.IntegerType()),
])

DIM_HORARIO_QUEIMADA = T.StructType([
    T.StructField("id_horario", T.IntegerType()),
    T.StructField("id_horario_clima", T.IntegerType()),
    T.StructField("hora", T.IntegerType()),
    T.StructField("minuto", T.IntegerType()),
])

DIM_LOCAL_CLIMA = T.StructType([
    T.StructField("id_local", T.IntegerType()),
    T.StructField("regiao_uf", T.StringType()),
    T.StructField("sigla_uf", T.StringType()),
    T.StructField("nome_uf", T.StringType()),
    T.StructField("nome_municipio", T.StringType()),
    T.StructField("id_municipio", T.IntegerType()),
])

DIM_LOCAL_QUEIMADA = T.StructType([
    *DIM_LOCAL_CLIMA.fields,
    T.StructField("id_local_clima", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("bioma", T.StringType()),
])

FCT_QUEIMADA = T.StructType([
    T.StructField("id_data", T.IntegerType()),
    T.StructField("id_local", T.IntegerType()),
    T.StructField("id_horario", T.IntegerType()),
    T.StructField("precipitacao", T.DoubleType()),
    T.StructField("risco_fogo", T.DoubleType()),
    T.StructField("potencia_radiativa_fogo", T.DoubleType()),
    T.StructField("dias_sem_chuva", T.LongType()),
])

FCT_CLIMA = T.StructType([
    T.StructField("id_data", T.IntegerType()),
    T.StructField("id_local", T.IntegerType()),
    T.StructField("id_horario", T.IntegerType()),
    *[T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES],
])

# Warehouse table name -> declared schema, in the order tables are written
# (dimensions before the facts that reference them).
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_data": DIM_DATA,
    "dim_horario_clima": DIM_HORARIO_CLIMA,
    "dim_horario_queimada": DIM_HORARIO_QUEIMADA,
    "dim_local_clima": DIM_LOCAL_CLIMA,
    "dim_local_queimada": DIM_LOCAL_QUEIMADA,
    "fct_queimada": FCT_QUEIMADA,
    "fct_clima": FCT_CLIMA,
}
WAREHOUSE_TABLES = list(WAREHOUSE_SCHEMAS)
