"""Readers for every kind of source a build can name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from firecube.sources.spec import SourceSpec, SpecError


def read_csv(spark: SparkSession, path: str, options: Mapping[str, str] | None = None,
             schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header; types inferred unless a schema is given.

    Caller options win, e.g. ``{"sep": ";", "encoding": "ISO-8859-1"}`` for a
    Latin-1 directory exported from a spreadsheet.
    """
    opts = {"header": "true", "inferSchema": "false" if schema is not None else "true"}
    opts.update(options or {})
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """One or more Parquet files or folders; any file suffix works."""
    return spark.read.parquet(*paths)


def read_bigquery(spark: SparkSession, table: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """A whole table through the BigQuery connector, which must be on the classpath."""
    return spark.read.format("bigquery").options(**(options or {})).option("table", table).load()


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, properties: Mapping[str, str] | None = None) -> DataFrame:
    """A database table, read in parallel ranges of a numeric key when one is given."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if None in (lower_bound, upper_bound, num_partitions):
        raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions, properties=props)


def read_source(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """Open the source a spec names."""
    fmt = spec.format
    if fmt == "parquet":
        return read_parquet(spark, spec.location)
    if fmt == "csv":
        return read_csv(spark, spec.location, spec.options)
    if fmt == "bigquery":
        return read_bigquery(spark, spec.location, spec.options)
    if fmt == "table":
        return spark.table(spec.location)
    if fmt == "jdbc":
        opts = dict(spec.options)
        url = opts.pop("url", None)
        if not url:
            raise SpecError("a jdbc source needs an 'url' option")
        return spark.read.format("jdbc").options(url=url, dbtable=spec.location, **opts).load()
    raise SpecError(f"unknown source format {fmt!r}")


def resolve_table_paths(name: str, roots: Sequence[str], aliases: Mapping[str, Sequence[str]] | None = None,
                        suffixes: Sequence[str] = ("", ".parquet", ".pqt", ".pqt.zstd")) -> list[str]:
    """Candidate locations of a logical table below several roots.

    The first root that holds the table wins, so a draft root listed first
    shadows the main one.  Each candidate is ``root/alias+suffix``.
    """
    names = [name, *((aliases or {}).get(name, ()))]
    out = []
    for root in roots:
        base = root.rstrip("/")
        out.extend(f"{base}/{n}{s}" for n in names for s in suffixes)
    return out


def open_warehouse_table(spark: SparkSession, name: str, roots: Sequence[str],
                         aliases: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Open a table by logical name: a catalog table, or the first path that exists.

    A missing table raises instead of loading as an empty frame.
    """
    if spark.catalog.tableExists(name):
        return spark.table(name)
    errors = []
    for path in resolve_table_paths(name, roots, aliases):
        try:
            # Opening Parquet lists the files and reads a footer, so a
            # missing path fails here and the next candidate is tried.
            return spark.read.parquet(path)
        except Exception as exc:
            errors.append(f"{path}: {type(exc).__name__}")
    raise FileNotFoundError(f"no table {name!r} under {list(roots)}: {errors}")
