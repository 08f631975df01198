"""Table maintenance: compact rewrites, clustered layouts and statistics.

Rewrites go to a new folder; the catalog entry is moved to the new folder
only after the write has finished, so readers by name see the old table or
the new one, never a mix.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def table_location(spark: SparkSession, name: str) -> str:
    """Folder of the files behind a catalog table."""
    return spark.sql(f"DESCRIBE FORMATTED {_quote(name)}").where("col_name = 'Location'").first()["data_type"]


def publish(spark: SparkSession, name: str, location: str, fmt: str = "parquet", analyze: bool = False) -> DataFrame:
    """Point catalog table ``name`` at ``location`` (creating it if absent).

    Moving a table drops its statistics; ``analyze`` stores its row count and
    size anew, which needs the files' footers only.
    """
    q = _quote(name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {q} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {q}")
    else:
        spark.sql(f"CREATE TABLE {q} USING {fmt} LOCATION '{location}'")
    if analyze:
        spark.sql(f"ANALYZE TABLE {q} COMPUTE STATISTICS")
    return spark.table(name)


def rewrite_table(df: DataFrame, location: str, fmt: str = "parquet", compression: str | None = "zstd",
                  max_records_per_file: int | None = 1_000_000, files: int | None = None) -> None:
    """Write ``df`` compactly: ``files`` output files (by repartitioning) of
    at most ``max_records_per_file`` rows, with the chosen codec."""
    out = df.repartition(files) if files else df
    writer = out.write.mode("overwrite").format(fmt)
    if compression:
        writer = writer.option("compression", compression)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.save(location)


def interleaved(df: DataFrame, first: str, second: str) -> Column:
    """A 32-bit place on a Z-shaped curve over two dense keys (numbered from 0), NULL before 0.

    Neighbours on the curve are near in both keys, so files that hold one
    stretch of it each cover a small range of either key.
    """
    top = df.agg(F.max(first).alias("a"), F.max(second).alias("b")).first()

    def spread(key: str, most: int | None) -> Column:
        """The key scaled to 16 bits, with a free bit before each."""
        x = F.floor((F.coalesce(F.col(key), F.lit(-1)) + 1) * F.lit(65535.0 / ((most or 0) + 1))).cast("bigint")
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask))
        return x

    return F.shiftleft(spread(first, top["a"]), 1) + spread(second, top["b"])


def cluster_table(df: DataFrame, location: str, order_by: Sequence[str], partitions: int,
                  partition_by: Sequence[str] = (), compression: str | None = "zstd",
                  bloom_filter_columns: Sequence[str] = (), max_records_per_file: int = 1_000_000,
                  interleave: bool = False) -> None:
    """Lay out rows so range filters on ``order_by`` skip files and row groups.

    Rows are range-partitioned and sorted on ``order_by``, so filters on its
    first column skip most files.  ``interleave`` orders two dense keys on a
    curve that keeps both near instead (see ``interleaved``), so filters on
    either skip files.  Parquet minima and maxima then prune files and row groups.  Equality lookups can
    also use Parquet bloom filters written for ``bloom_filter_columns``.
    Ranges are even only on average, so files are also cut at
    ``max_records_per_file``.  ``partition_by`` adds folder partitions for
    filters on a low-cardinality column.
    """
    curve = [interleaved(df, *order_by)] if interleave else []
    order = [*curve, *[F.col(c).asc_nulls_first() for c in order_by]]
    out = df.repartitionByRange(partitions, *order).sortWithinPartitions(*partition_by, *order)
    writer = out.write.mode("overwrite").format("parquet").option("maxRecordsPerFile", str(max_records_per_file))
    if compression:
        writer = writer.option("compression", compression)
    for c in bloom_filter_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)


def bucket_table(spark: SparkSession, df: DataFrame, name: str, location: str, buckets: int,
                 bucket_by: Sequence[str], sort_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` bucketed (and sorted) on a join key, so joins on it
    between tables with the same bucketing skip the shuffle."""
    writer = df.write.mode("overwrite").format("parquet").option("path", location).bucketBy(buckets, *bucket_by)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.saveAsTable(name)
    return spark.table(name)


STATS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("null_count", T.LongType()),
    T.StructField("distinct_count", T.LongType()),
    T.StructField("min_text", T.StringType()),
    T.StructField("max_text", T.StringType()),
])


def _as_text(c: str, dtype: T.DataType):
    col = F.col(c)
    if isinstance(dtype, T.TimestampNTZType):
        return F.substring(col.cast("string"), 1, 19)
    if isinstance(dtype, T.TimestampType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    return col.cast("string")


def column_statistics(name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs, exact distinct values, minimum and maximum per column.

    One scan for counts, minima and maxima; each exact distinct count groups
    one column in its own type and reads no other.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(fields):
        aggs += [F.count_if(F.col(f.name).isNull()).alias(f"_z{i}"), F.min(f.name).alias(f"_lo{i}"),
                 F.max(f.name).alias(f"_hi{i}")]
    scan = df.agg(*aggs)
    distinct = reduce(DataFrame.unionByName, [
        df.select(f.name).where(F.col(f.name).isNotNull()).distinct().agg(F.lit(i).alias("i"), F.count(F.lit(1)).alias("_d"))
        for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                     F.col("_n").cast("bigint").alias("row_count"), F.col(f"_z{i}").cast("bigint").alias("null_count"),
                     F.lit(i).alias("i"),
                     _as_text(f"_lo{i}", f.dataType).alias("min_text"),
                     _as_text(f"_hi{i}", f.dataType).alias("max_text"))
            for i, f in enumerate(fields)]
    base = scan.select(F.inline(F.array(*rows)))
    out = base.join(distinct, "i", "left")
    return out.select("table_name", "column_name", "row_count", "null_count",
                      F.coalesce(F.col("_d"), F.lit(0)).cast("bigint").alias("distinct_count"),
                      "min_text", "max_text")


def create_tables(spark: SparkSession, schemas: dict[str, T.StructType], root: str,
                  database: str | None = None) -> list[str]:
    """Create each table with its declared columns if it does not exist yet.

    Tables are Parquet files under ``root/<name>``; existing tables (and
    their data) are left alone.  Returns the qualified names.
    """
    names = []
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    for name, schema in schemas.items():
        full = f"{database}.{name}" if database else name
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(full)} ({columns}) USING parquet "
                  f"LOCATION '{root.rstrip('/')}/{name}'")
        names.append(full)
    return names


def analyze_tables(spark: SparkSession, names: Iterable[str]) -> None:
    """Store the statistics of catalog tables that the optimizer plans with."""
    for name in names:
        spark.sql(f"ANALYZE TABLE {_quote(name)} COMPUTE STATISTICS FOR ALL COLUMNS")


def maintain_tables(spark: SparkSession, names: Mapping[str, str], root: str,
                    order_by: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rewrite catalog tables (table -> catalog name) below ``root`` and refresh their statistics.

    Tables in ``order_by`` are laid out by those keys, uncompressed.  A name
    moves to its new files only after they are complete, so readers see the
    old or the new table, and a failed run leaves every table readable.
    Returns rows, columns and data files per table.
    """
    report = []
    for table, name in names.items():
        old, location = spark.table(name), f"{root}/{table}"
        if table in order_by:
            # About one file per million rows.
            files = max(1, -(-old.count() // 1_000_000))
            cluster_table(old, location, order_by[table], files, compression="uncompressed",
                          bloom_filter_columns=order_by[table][1:], interleave=True)
        else:
            rewrite_table(old, location)
        new = publish(spark, name, location)
        report.append((table, new.count(), len(new.columns), len(new.inputFiles())))
    analyze_tables(spark, names.values())
    return spark.createDataFrame(report, "table_name string, row_count bigint, n_columns int, n_files bigint")
