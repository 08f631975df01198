"""Continuous ingest of detections and readings with Structured Streaming.

Each ingest reads arriving Parquet files as a stream, cleans the rows, and
in every micro-batch writes the batch's result to its own folder
``batch_id=<n>`` below the target (``foreachBatch``).  The streaming
checkpoint records which files each batch consumed, so a restart re-runs an
unfinished batch on the same files; its folder is then overwritten, never
appended to, so nothing is lost or counted twice.

* Deduplicating ingests write, per batch, one row per natural key: the
  first by the measures (ascending, NULLs last).  The table is the same
  choice made across all batch folders; since "first" is a minimum, the
  result does not depend on how the stream was cut into batches, and rows
  of any lateness still count.  ``compact`` rewrites the folders into one
  snapshot.
* The daily counter keeps running totals in the streaming state store,
  keyed by day and state; each batch writes the updated totals, and the
  table is the latest total per key.  An optional watermark bounds the state
  by lateness instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from firecube.operators.dedupe import dedupe_by_key
from firecube.plans.cleaning import clean_fires, clean_weather
from firecube.plans.schemas import FIRE_MEASURES, RAW_FIRES, RAW_WEATHER, WEATHER_MEASURES

FIRE_KEY = ["data_hora", "id_municipio", "sigla_uf", "latitude", "longitude", "bioma"]
WEATHER_KEY = ["data_hora", "id_municipio", "sigla_uf"]

def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files under ``source`` (a folder or a glob) as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


def _batch_writer(target: str, per_batch: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        per_batch(batch).write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}")

    return write


def _run(stream: DataFrame, target: str, checkpoint: str, per_batch: Callable[[DataFrame], DataFrame],
         output_mode: str = "append", once: bool = True, processing_time: str | None = None):
    writer = (
        stream.writeStream.foreachBatch(_batch_writer(target, per_batch))
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def fire_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                files_per_batch: int | None = None, once: bool = True, processing_time: str | None = None):
    """Start the fire ingest; with ``once`` it processes what has arrived and stops."""
    stream = clean_fires(read_stream(spark, source, RAW_FIRES, files_per_batch))

    def per_batch(batch: DataFrame) -> DataFrame:
        return dedupe_by_key(batch, FIRE_KEY, FIRE_MEASURES)

    return _run(stream, target, checkpoint, per_batch, once=once, processing_time=processing_time)


def weather_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                   files_per_batch: int | None = None, once: bool = True, processing_time: str | None = None):
    """Start the weather ingest; ``vento_direcao`` is stored as double."""
    stream = clean_weather(read_stream(spark, source, RAW_WEATHER, files_per_batch)).withColumn(
        "vento_direcao", F.col("vento_direcao").cast("double"))

    def per_batch(batch: DataFrame) -> DataFrame:
        return dedupe_by_key(batch, WEATHER_KEY, WEATHER_MEASURES)

    return _run(stream, target, checkpoint, per_batch, once=once, processing_time=processing_time)


def _batches(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.parquet(target)
    except AnalysisException:
        return None


def ingested(spark: SparkSession, target: str, key: Sequence[str], measures: Sequence[str],
             schema: T.StructType) -> DataFrame:
    """The deduplicated table: the first row per key over all batch folders."""
    df = _batches(spark, target)
    if df is None:
        return spark.createDataFrame([], schema)
    return dedupe_by_key(df.drop("batch_id"), key, measures).select(*schema.fieldNames())


def fire_table(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("data_hora", T.TimestampNTZType()), T.StructField("id_municipio", T.IntegerType()),
        T.StructField("sigla_uf", T.StringType()), T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()), T.StructField("bioma", T.StringType()),
        T.StructField("precipitacao", T.DoubleType()), T.StructField("risco_fogo", T.DoubleType()),
        T.StructField("potencia_radiativa_fogo", T.DoubleType()), T.StructField("dias_sem_chuva", T.LongType()),
    ])
    return ingested(spark, target, FIRE_KEY, FIRE_MEASURES, schema)


def weather_table(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("data_hora", T.TimestampNTZType()), T.StructField("id_municipio", T.IntegerType()),
        T.StructField("sigla_uf", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES],
    ])
    return ingested(spark, target, WEATHER_KEY, WEATHER_MEASURES, schema)


def compact(spark: SparkSession, table: DataFrame, snapshot: str) -> DataFrame:
    """Write the current deduplicated table as one snapshot and open it."""
    table.write.mode("overwrite").parquet(snapshot)
    return spark.read.parquet(snapshot)


# ------------------------------------------------------------ daily counts

DAILY_SCHEMA = T.StructType([
    T.StructField("dia", T.DateType()), T.StructField("sigla_uf", T.StringType()),
    T.StructField("n_focos", T.LongType()), T.StructField("soma_potencia", T.DoubleType()),
])


def daily_fire_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                      files_per_batch: int | None = None, lateness: str | None = None,
                      once: bool = True, processing_time: str | None = None):
    """Start the running count of fires and fire power per state and day.

    The state store holds one running total per (day, state): a size set by
    the calendar and the number of state codes, not by the rows.  So by
    default rows of any lateness are counted.  ``lateness`` (for example
    ``"121 days"``) adds a watermark that drops state, and rows, older than
    that behind the latest detection.
    """
    clean = clean_fires(read_stream(spark, source, RAW_FIRES, files_per_batch)).where(
        F.col("data_hora").isNotNull())
    if lateness:
        # Watermarks need a zoned timestamp; the calendar day still comes
        # from the zone-less value, so it never depends on the session zone.
        clean = clean.withColumn("_event", F.col("data_hora").cast("timestamp")).withWatermark("_event", lateness)
        keys = [F.window("_event", "1 day").start.alias("w_start")]
    else:
        keys = [F.lit(None).cast("timestamp").alias("w_start")]
    totals = (
        clean.groupBy(*keys, F.to_date("data_hora").alias("dia"), "sigla_uf")
        .agg(F.count(F.lit(1)).alias("n_focos"), F.sum("potencia_radiativa_fogo").alias("soma_potencia"))
    )

    def per_batch(batch: DataFrame) -> DataFrame:
        return batch

    return _run(totals, target, checkpoint, per_batch, output_mode="update", once=once,
                processing_time=processing_time)


def daily_table(spark: SparkSession, target: str) -> DataFrame:
    """The latest running totals per (day, state)."""
    df = _batches(spark, target)
    if df is None:
        return spark.createDataFrame([], DAILY_SCHEMA)
    latest = df.groupBy("w_start", "dia", "sigla_uf").agg(
        F.max_by(F.struct("n_focos", "soma_potencia"), F.col("batch_id")).alias("_t"))
    return latest.groupBy("dia", "sigla_uf").agg(
        F.sum("_t.n_focos").cast("bigint").alias("n_focos"), F.sum("_t.soma_potencia").alias("soma_potencia"))
