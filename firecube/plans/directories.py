"""The two directories: states and municipalities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firecube.sources.readers import read_csv

# Header names of the municipality directory as exported from the national
# spreadsheet, and the encoding and separator of that export.
MUNICIPALITY_CODE_HEADER = "CÓDIGO DO MUNICÍPIO - IBGE"
MUNICIPALITY_NAME_HEADER = "MUNICÍPIO - IBGE"
MUNICIPALITY_CSV_OPTIONS = {"sep": ";", "encoding": "ISO-8859-1"}

MUNICIPALITY_CSV_SCHEMA = T.StructType([
    T.StructField(MUNICIPALITY_CODE_HEADER, T.StringType()),
    T.StructField(MUNICIPALITY_NAME_HEADER, T.StringType()),
])


def read_municipality_csv(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """The spreadsheet export: ';'-separated Latin-1 text with a header line.

    Blanks around names are kept, as they are part of the value.
    """
    opts = {**MUNICIPALITY_CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", **(options or {})}
    return read_csv(spark, path, opts, schema=MUNICIPALITY_CSV_SCHEMA)


def conform_municipalities(df: DataFrame) -> DataFrame:
    """Code as int and name as given, one row per input line (repeats kept)."""
    if MUNICIPALITY_CODE_HEADER in df.columns:
        code, name = F.col(f"`{MUNICIPALITY_CODE_HEADER}`"), F.col(f"`{MUNICIPALITY_NAME_HEADER}`")
    else:
        code, name = F.col("id_municipio"), F.col("nome_municipio")
    return df.select(F.trim(code.cast("string")).try_cast("int").alias("id_municipio"),
                     name.cast("string").alias("nome_municipio"))
