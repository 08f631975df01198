"""Building, writing, resuming and opening the seven-table warehouse.

A full build reads four sources, writes the five dimensions, reads each back
and builds the facts from the stored dimensions, so fact keys always refer to
the keys that were written.  Every table is written by overwrite.  After each
table a small manifest entry records it; a restart (``resume=True``) keeps
the tables the interrupted run finished and rebuilds the others.  Because
keys are a pure function of the inputs, a rebuilt table equals the one an
uninterrupted run would have written.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from firecube.plans.cleaning import clean_fires, clean_weather
from firecube.plans.dimensions import (
    dim_date,
    dim_fire_location,
    dim_hour,
    dim_minute,
    dim_weather_location,
)
from firecube.plans.directories import MUNICIPALITY_CODE_HEADER, conform_municipalities
from firecube.plans.facts import fact_fire, fact_weather
from firecube.plans.maintenance import publish
from firecube.plans.schemas import (
    RAW_FIRES,
    RAW_MUNICIPALITIES,
    RAW_STATES,
    RAW_WEATHER,
    WAREHOUSE_SCHEMAS,
    WAREHOUSE_TABLES,
)
from firecube.session import new_work_dir
from firecube.sources.readers import read_source
from firecube.sources.sinks import read_sink, write_sink
from firecube.sources.spec import BuildSpec
from firecube.sources.validate import require_columns

SOURCE_FILES = {
    "fires": "fire_detections",
    "weather": "weather_readings",
    "states": "state_directory",
    "municipalities": "municipality_directory",
}


@dataclass
class RawSources:
    """The four raw inputs of a build."""

    fires: DataFrame
    weather: DataFrame
    states: DataFrame
    municipalities: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RawSources":
        base = folder.rstrip("/")
        return cls(**{role: spark.read.parquet(f"{base}/{name}.parquet") for role, name in SOURCE_FILES.items()})

    @classmethod
    def from_spec(cls, spark: SparkSession, spec: BuildSpec) -> "RawSources":
        raw = cls(**{role: read_source(spark, s) for role, s in spec.sources.items()})
        # The directory may come as the spreadsheet export with its own headers.
        if MUNICIPALITY_CODE_HEADER in raw.municipalities.columns:
            raw.municipalities = conform_municipalities(raw.municipalities)
        raw.validate()
        return raw

    def validate(self) -> None:
        require_columns(self.fires, RAW_FIRES, "fire source")
        require_columns(self.weather, RAW_WEATHER, "weather source")
        require_columns(self.states, RAW_STATES, "state directory")
        require_columns(self.municipalities, RAW_MUNICIPALITIES, "municipality directory")

    def clean_fires(self) -> DataFrame:
        return clean_fires(self.fires)

    def clean_weather(self) -> DataFrame:
        return clean_weather(self.weather)


@dataclass
class Warehouse:
    """The fact constellation: five dimensions and two facts sharing ``dim_data``."""

    dim_data: DataFrame
    dim_horario_clima: DataFrame
    dim_horario_queimada: DataFrame
    dim_local_clima: DataFrame
    dim_local_queimada: DataFrame
    fct_queimada: DataFrame
    fct_clima: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Warehouse":
        return cls(**{name: tables[name] for name in WAREHOUSE_TABLES})

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Warehouse":
        base = root.rstrip("/")
        return cls(**{name: spark.read.parquet(f"{base}/{name}") for name in WAREHOUSE_TABLES})


def table_builders(spark: SparkSession, raw: RawSources, stored: Callable[[str], DataFrame],
                   partitions: int | None = None) -> dict[str, Callable[[], DataFrame]]:
    """One builder per table, in write order.  ``stored(name)`` returns a
    dimension as written, so later tables depend on stored keys only."""
    fires = raw.clean_fires
    weather = raw.clean_weather
    return {
        "dim_data": lambda: dim_date(fires(), weather(), partitions),
        "dim_horario_clima": lambda: dim_hour(spark),
        "dim_horario_queimada": lambda: dim_minute(spark, stored("dim_horario_clima")),
        "dim_local_clima": lambda: dim_weather_location(weather(), raw.states, raw.municipalities, partitions),
        "dim_local_queimada": lambda: dim_fire_location(
            fires(), raw.states, raw.municipalities, stored("dim_local_clima"), partitions),
        "fct_queimada": lambda: fact_fire(
            fires(), stored("dim_data"), stored("dim_local_queimada"), stored("dim_horario_queimada")),
        "fct_clima": lambda: fact_weather(
            weather(), stored("dim_data"), stored("dim_local_clima"), stored("dim_horario_clima")),
    }


def build_warehouse(spark: SparkSession, raw: RawSources, partitions: int | None = None) -> Warehouse:
    """The seven tables as DataFrames, without writing them.

    Dimension keys are materialized in the checkpoint folder as they are
    assigned; facts stay lazy plans over them.
    """
    built: dict[str, DataFrame] = {}
    builders = table_builders(spark, raw, lambda name: built[name], partitions)
    for name, make in builders.items():
        built[name] = make()
    return Warehouse.from_tables(built)


# ---------------------------------------------------------------- manifest

MANIFEST_SCHEMA = T.StructType([
    T.StructField("build_id", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("at_ms", T.LongType()),
])


def _record(spark: SparkSession, manifest: str, build_id: str, event: str, table: str | None,
            rows: int | None) -> None:
    entry = spark.createDataFrame([(build_id, event, table, rows, int(time.time() * 1000))], MANIFEST_SCHEMA)
    entry.coalesce(1).write.mode("append").json(manifest)


def _read_manifest(spark: SparkSession, manifest: str) -> DataFrame | None:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).json(manifest)
    except AnalysisException:
        return None


def finished_tables(spark: SparkSession, manifest: str) -> tuple[str | None, dict[str, int]]:
    """The latest build that was started and not finished, and the tables it stored, with their row counts."""
    log = _read_manifest(spark, manifest)
    if log is None:
        return None, {}
    latest = log.where(F.col("event") == "start").orderBy(F.col("at_ms").desc()).limit(1).collect()
    if not latest:
        return None, {}
    build_id = latest[0]["build_id"]
    if not log.where((F.col("build_id") == build_id) & (F.col("event") == "finished")).isEmpty():
        return None, {}
    done = log.where((F.col("build_id") == build_id) & (F.col("event") == "done")).collect()
    return build_id, {r["table_name"]: int(r["row_count"]) for r in done}


MANIFEST_OUT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


# Tables each table is built from; a table is written once these are stored.
DEPENDS_ON = {
    "dim_data": [],
    "dim_horario_clima": [],
    "dim_horario_queimada": ["dim_horario_clima"],
    "dim_local_clima": [],
    "dim_local_queimada": ["dim_local_clima"],
    "fct_queimada": ["dim_data", "dim_local_queimada", "dim_horario_queimada"],
    "fct_clima": ["dim_data", "dim_local_clima", "dim_horario_clima"],
}


def run_build(spark: SparkSession, spec: BuildSpec, manifest: str | None = None,
              resume: bool = False, only: list[str] | None = None, concurrency: int = 3) -> DataFrame:
    """Run a full build (or finish an interrupted one) and return its manifest.

    Sources are checked against their declared columns before use; every
    sink writes by overwrite; a failed write raises.  A table is written as
    soon as the tables it depends on are stored; up to ``concurrency``
    independent tables are written at the same time, as concurrent Spark
    jobs, so small dimensions do not leave the cluster idle.  With
    ``resume`` the tables the latest run recorded as finished are kept, and
    everything else is written again (overwriting any half-written output).
    ``only`` limits the run to some tables (the others must already be
    stored); the manifest then lists just those.
    """
    if spec.shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(spec.shuffle_partitions))
    raw = RawSources.from_spec(spark, spec)
    done: dict[str, int] = {}
    build_id = None
    if resume:
        if manifest is None:
            raise ValueError("resuming needs the manifest of the interrupted run")
        build_id, done = finished_tables(spark, manifest)
    if build_id is None:
        build_id = uuid.uuid4().hex
        done = {}
        if manifest:
            _record(spark, manifest, build_id, "start", None, None)

    def stored(name: str) -> DataFrame:
        return read_sink(spark, spec.sinks[name])

    builders = table_builders(spark, raw, stored, spec.shuffle_partitions)

    # Concurrent appends into one folder would share its temporary folder,
    # so manifest entries are written one at a time.
    recording = threading.Lock()

    def write(name: str) -> int:
        write_sink(builders[name](), spec.sinks[name])
        back = stored(name)
        require_columns(back, WAREHOUSE_SCHEMAS[name], f"written table {name}")
        rows = back.count()
        if manifest:
            with recording:
                _record(spark, manifest, build_id, "done", name, rows)
        return rows

    wanted = [n for n in WAREHOUSE_TABLES if only is None or n in only]
    counts: dict[str, int] = {n: done[n] for n in wanted if n in done}
    stored_now = set(done) | (set(WAREHOUSE_TABLES) - set(wanted))
    pending = [n for n in wanted if n not in done]
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        running: dict[Future, str] = {}
        while pending or running:
            for n in [n for n in pending if all(d in stored_now for d in DEPENDS_ON[n])]:
                running[pool.submit(write, n)] = n
                pending.remove(n)
            if not running:
                raise RuntimeError(f"tables {pending} depend on tables that are not stored")
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                name = running.pop(future)
                counts[name] = future.result()
                stored_now.add(name)
    if manifest and only is None:
        _record(spark, manifest, build_id, "finished", None, None)
    return spark.createDataFrame([(n, counts[n]) for n in WAREHOUSE_TABLES if n in counts], MANIFEST_OUT)


# --------------------------------------------------------- per-session cache

_BUILT: dict[tuple, str] = {}
_PUBLISHED: dict[str, dict[str, str]] = {}


def _file_states(spark: SparkSession, source_dir: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of every source file, in any store that Spark reads."""
    states = []
    for name in SOURCE_FILES.values():
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}.parquet")
        store = path.getFileSystem(spark._jsc.hadoopConfiguration())
        states += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in store.listStatus(path)]
    return states


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Folder of the warehouse built from the raw tables in ``source_dir``.

    Built once per session and state of the source files into the shared
    working folder; later calls reuse it until a file changes.
    """
    key = (spark.sparkContext.applicationId, *_file_states(spark, source_dir))
    root = _BUILT.get(key)
    if root is None:
        root = new_work_dir(spark, "warehouse")
        spec = BuildSpec.for_folders(source_dir, root, WAREHOUSE_TABLES)
        run_build(spark, spec)
        _BUILT[key] = root
    return root


def live_names(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Catalog name of each table of the warehouse built from ``source_dir``.

    Queries open these names and maintenance replaces the tables behind them.
    """
    root = warehouse_root(spark, source_dir)
    if root not in _PUBLISHED:
        suffix = root.rsplit("-", 1)[-1]
        names = {table: f"{table}_{suffix}" for table in WAREHOUSE_TABLES}
        for table, name in names.items():
            publish(spark, name, f"{root}/{table}")
        _PUBLISHED[root] = names
    return _PUBLISHED[root]


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse built from ``source_dir``, opened by its catalog names, so
    queries are planned with stored statistics and read what maintenance wrote last."""
    return Warehouse.from_tables({table: spark.table(name) for table, name in live_names(spark, source_dir).items()})
