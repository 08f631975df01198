"""The five dimensions of the fire / weather constellation.

Keys are dense, 0-based and follow the natural key (ascending, NULLs first);
see ``firecube.operators.keys``.  Directories are tiny and bounded (27
states, a few thousand municipalities), so they are broadcast behind a size
check; the fire location dimension grows with the data and never is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firecube.functions.calendar import calendar_columns
from firecube.operators.joins import bridge_link, cross_grid, enrich_lookup, unique_lookup
from firecube.operators.keys import dense_keys
from firecube.operators.setops import union_distinct
from firecube.plans.schemas import (
    DIM_DATA,
    DIM_LOCAL_CLIMA,
    DIM_LOCAL_QUEIMADA,
    FIRE_POINT,
    FIRE_POINT_ORDER,
    WEATHER_PLACE,
)



def dim_hour(spark: SparkSession) -> DataFrame:
    """The 24 hours of the weather star; the key is the hour."""
    return spark.range(24).select(
        F.col("id").cast("int").alias("id_horario"), F.col("id").cast("int").alias("hora")
    )


def dim_minute(spark: SparkSession, hours: DataFrame) -> DataFrame:
    """The 1,440 minutes of the fire star, each linked to its hour's key."""
    grid = cross_grid(spark, hora=(0, 23), minuto=(0, 59))
    linked = bridge_link(grid, hours, ["hora"], "id_horario", "id_horario_clima", known_small=True)
    return linked.select(
        (F.col("hora") * 60 + F.col("minuto")).cast("int").alias("id_horario"),
        F.col("id_horario_clima").cast("int"),
        F.col("hora").cast("int"),
        F.col("minuto").cast("int"),
    )


def dim_date(fires: DataFrame, weather: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per distinct timestamp of either cleaned source, in time order."""
    members = union_distinct(
        [fires.select(F.col("data_hora").alias("date_time_iso")),
         weather.select(F.col("data_hora").alias("date_time_iso"))]
    )
    keyed = dense_keys(members, ["date_time_iso"], "id_data", partitions)
    return date_attributes(keyed)


def date_attributes(keyed: DataFrame) -> DataFrame:
    """Calendar attributes beside ``id_data`` and ``date_time_iso``."""
    cal = calendar_columns("date_time_iso")
    return keyed.select(
        F.col("id_data").cast("int"),
        F.col("date_time_iso"),
        *[cal[f.name].alias(f.name) for f in DIM_DATA.fields[2:]],
    )


def state_lookup(states: DataFrame) -> DataFrame:
    """State code -> name and region, one row per code."""
    return unique_lookup(states, ["sigla"], ["nome", "regiao"])


def municipality_lookup(municipalities: DataFrame) -> DataFrame:
    """Municipality code -> name (as given, blanks kept), one row per code."""
    return unique_lookup(municipalities, ["id_municipio"], ["nome_municipio"])


def name_places(df: DataFrame, states: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Attach municipality name, state name and region; unmatched codes give NULL."""
    out = enrich_lookup(df, municipality_lookup(municipalities), {"id_municipio": "id_municipio"},
                        {"nome_municipio": "nome_municipio"})
    return enrich_lookup(out, state_lookup(states), {"sigla_uf": "sigla"},
                         {"nome": "nome_uf", "regiao": "regiao_uf"})


def dim_weather_location(weather: DataFrame, states: DataFrame, municipalities: DataFrame,
                         partitions: int | None = None) -> DataFrame:
    """Distinct (municipality, state) of the weather source, named."""
    members = weather.select(*WEATHER_PLACE).distinct()
    keyed = dense_keys(members, WEATHER_PLACE, "id_local", partitions)
    named = name_places(keyed, states, municipalities)
    return named.select(*DIM_LOCAL_CLIMA.fieldNames())


def dim_fire_location(fires: DataFrame, states: DataFrame, municipalities: DataFrame,
                      weather_locations: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct fire points, named, with the bridge key to their weather location."""
    members = fires.select(*FIRE_POINT).distinct()
    keyed = dense_keys(members, FIRE_POINT_ORDER, "id_local", partitions)
    return fire_location_attributes(keyed, states, municipalities, weather_locations)


def fire_location_attributes(keyed: DataFrame, states: DataFrame, municipalities: DataFrame,
                             weather_locations: DataFrame) -> DataFrame:
    """Names, region and ``id_local_clima`` for keyed fire points."""
    named = name_places(keyed, states, municipalities)
    linked = bridge_link(named, weather_locations, WEATHER_PLACE, "id_local", "id_local_clima")
    return linked.select(*DIM_LOCAL_QUEIMADA.fieldNames())
