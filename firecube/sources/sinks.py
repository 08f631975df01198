"""Writers: Parquet folders, catalog tables and JDBC databases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from firecube.sources.spec import SinkSpec, SpecError

# Rows per JDBC insert batch for bulk loads.
JDBC_BATCH_ROWS = 50_000


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None,
                  partition_by: Sequence[str] | None = None, max_records_per_file: int | None = None) -> None:
    """Write Parquet; ``overwrite`` replaces the folder's contents entirely."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if compression:
        writer = writer.option("compression", compression)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: Mapping[str, str] | None = None, batch_rows: int = JDBC_BATCH_ROWS,
               cascade: bool = False) -> None:
    """Bulk-load a database table in batches.

    Overwrite truncates instead of dropping, so the table's DDL, keys and
    grants survive; a failed truncate raises rather than turning into an
    append.
    """
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_rows))
        .option("truncate", "true")
        .option("cascadeTruncate", "true" if cascade else "false")
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def save_table(df: DataFrame, name: str, mode: str = "overwrite", fmt: str = "parquet",
               bucket_by: Sequence[str] = (), buckets: int | None = None, path: str | None = None) -> None:
    """Store a result under a catalog name; running again replaces it.

    With ``bucket_by`` the rows are hashed into ``buckets`` files per key and
    sorted by it, so joins and aggregations on that key between tables
    bucketed the same way need no shuffle.
    """
    writer = df.write.mode(mode).format(fmt)
    if path:
        writer = writer.option("path", path)
    if bucket_by:
        if not buckets:
            raise SpecError("bucketing needs a bucket count")
        writer = writer.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
    writer.saveAsTable(name)


def write_sink(df: DataFrame, spec: SinkSpec) -> None:
    """Write to the sink a spec names."""
    if spec.format == "parquet":
        write_parquet(df, spec.location, spec.mode, spec.options.get("compression"))
    elif spec.format == "table":
        opts = spec.options
        bucket_by = [c.strip() for c in opts.get("bucket_by", "").split(",") if c.strip()]
        buckets = int(opts["buckets"]) if "buckets" in opts else None
        save_table(df, spec.location, spec.mode, bucket_by=bucket_by, buckets=buckets, path=opts.get("path"))
    elif spec.format == "jdbc":
        opts = dict(spec.options)
        url = opts.pop("url", None)
        if not url:
            raise SpecError("a jdbc sink needs an 'url' option")
        write_jdbc(df, url, spec.location, spec.mode, opts)
    else:
        raise SpecError(f"unknown sink format {spec.format!r}")


def read_sink(spark, spec: SinkSpec) -> DataFrame:
    """Read back what ``write_sink`` wrote."""
    if spec.format == "parquet":
        return spark.read.parquet(spec.location)
    if spec.format == "table":
        return spark.table(spec.location)
    opts = dict(spec.options)
    url = opts.pop("url")
    return spark.read.format("jdbc").options(url=url, dbtable=spec.location, **opts).load()
