"""Merging later fire deliveries into the warehouse that queries read.

A merge writes the extended dimensions, the merged fact and the stored results
to new files, and moves the catalog names to them only when all of them are
complete.  The names move in an order that keeps every reader right: extended
dimensions serve the old fact as well as the new one, and stored results come
last.  If a move fails, the names that already moved go back.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firecube.plans.cleaning import clean_fires
from firecube.plans.facts import FACT_KEYS, fact_fire
from firecube.plans.incremental import append_dates, append_points, replace_rows
from firecube.plans.maintenance import publish, table_location
from firecube.plans.partials import FIRE_RESULTS, changed_rows, described_fires, finish, fire_sums, merge_sums
from firecube.plans.schemas import FCT_QUEIMADA, FIRE_MEASURES, WAREHOUSE_TABLES
from firecube.plans.views import VIEWS
from firecube.plans.warehouse import Warehouse

REPORT = "table_name string, row_count bigint, n_added bigint, n_changed bigint"


def publish_together(spark: SparkSession, locations: Mapping[str, str]) -> None:
    """Move catalog names to new locations in the given order, all of them or none.

    A name that did not exist before is dropped again when a later move fails.
    """
    before = {name: table_location(spark, name) if spark.catalog.tableExists(name) else None for name in locations}
    moved = []
    try:
        for name, location in locations.items():
            moved.append(name)
            publish(spark, name, location, analyze=True)
    except BaseException:
        for name in reversed(moved):
            if before[name] is not None:
                publish(spark, name, before[name], analyze=True)
            elif spark.catalog.tableExists(name):
                spark.sql(f"DROP TABLE {name}")
        raise


def match_stored(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """``incoming`` fact rows with the stored measures of the same key triple in ``_old``, NULL where there is none."""
    old = stored.select(*[F.col(k).alias(f"_{k}") for k in FACT_KEYS], F.struct(*FIRE_MEASURES).alias("_old"))
    same_key = reduce(lambda a, b: a & b, [incoming[k].eqNullSafe(old[f"_{k}"]) for k in FACT_KEYS])
    # A delivery is small beside the fact, so stored rows that it leaves alone go first, without a shuffle.
    old = old.join(incoming.select(*FACT_KEYS), same_key, "left_semi")
    return incoming.join(old, same_key, "left").select(*incoming.columns, "_old")


def apply_delivery(spark: SparkSession, tables: Mapping[str, str], views: Mapping[str, str], delivery: DataFrame,
                   states: DataFrame, municipalities: DataFrame, root: str) -> DataFrame:
    """Merge raw fire detections into live tables and refresh the stored results.

    ``tables`` and ``views`` map each warehouse table and stored result to its
    catalog name; ``root`` is a new folder for the files of this merge.  Keys
    that exist stay as they are, so deliveries build on each other, and the
    same delivery again changes nothing.  The first merge also stores the sums
    behind the results (under a result's name with a suffix); later ones merge
    theirs into them and read the facts only to replace rows.  Returns, for each table and result,
    its rows afterwards and, for tables, how many were added and changed.
    """
    live = Warehouse.from_tables({t: spark.table(tables[t]) for t in WAREHOUSE_TABLES})
    fires = clean_fires(delivery)
    counts = {t: df.count() for t, df in live.tables().items()}
    added, changed = dict.fromkeys(counts, 0), dict.fromkeys(counts, 0)
    merged: dict[str, str] = {}

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    def extend(table: str, rows: DataFrame) -> DataFrame:
        """The stored dimension, or the extended one if the delivery brings new members."""
        extended = write(rows, table)
        added[table] = extended.count() - counts[table]
        if added[table]:
            merged[table] = f"{root}/{table}"
        return extended

    dates = extend("dim_data", append_dates(live.dim_data, fires))
    points = extend("dim_local_queimada", append_points(live.dim_local_queimada, live.dim_local_clima, states, municipalities, fires))
    incoming = write(fact_fire(fires, dates, points, live.dim_horario_queimada), "delivered")
    found = write(match_stored(live.fct_queimada, incoming), "incoming")
    differs = F.col("_old").isNotNull() & ~F.struct(*FIRE_MEASURES).eqNullSafe(F.col("_old"))
    added["fct_queimada"], changed["fct_queimada"] = found.agg(F.count_if(F.col("_old").isNull()), F.count_if(differs)).first()
    facts = live.fct_queimada
    if added["fct_queimada"] or changed["fct_queimada"]:
        facts = write(replace_rows(facts, found.drop("_old")), "fct_queimada")
        merged["fct_queimada"] = f"{root}/fct_queimada"

    after = Warehouse.from_tables(live.tables() | {"dim_data": dates, "dim_local_queimada": points, "fct_queimada": facts})
    rows = [(t, counts[t] + added[t], added[t], changed[t]) for t in WAREHOUSE_TABLES]
    results = {}

    @cache
    def described(part: str) -> DataFrame:
        """All fires, or those that changed, with what the results group by; looked up once for all results."""
        return write(described_fires(after, facts.withColumn("sign", F.lit(1)) if part == "all" else changed_rows(found)), f"{part}_fires")

    def refresh(view: str) -> DataFrame:
        """The new version of a stored result, from stored sums where there are some."""
        result = FIRE_RESULTS.get(view)
        if result is None:
            # Fires do not touch it.
            return spark.table(views[view]) if spark.catalog.tableExists(views[view]) else keep(VIEWS[view](after), view)
        parts, names = {}, {"sums": f"{views[view]}_sums", "weather": f"{views[view]}_weather"}
        if spark.catalog.tableExists(names["sums"]):
            change = fire_sums(described("changed"), result)
            parts["sums"] = keep(merge_sums(spark.table(names["sums"]), change, result.groups), view, "_sums")
        else:
            parts["sums"] = keep(fire_sums(described("all"), result), view, "_sums")
        if result.weather:
            stored = spark.catalog.tableExists(names["weather"])
            parts["weather"] = spark.table(names["weather"]) if stored else keep(result.weather(after), view, "_weather")
        return keep(finish(view, parts), view)

    def keep(df: DataFrame, view: str, part: str = "") -> DataFrame:
        results[views[view] + part] = f"{root}/{view}{part}"
        return write(df, view + part)

    for view in VIEWS:
        rows.append((view, refresh(view).count(), None, None))
    publish_together(spark, {tables[t]: location for t, location in merged.items()} | results)
    return spark.createDataFrame(rows, REPORT)


def branch(spark: SparkSession, tables: Mapping[str, str], suffix: str) -> dict[str, str]:
    """New catalog names for the files behind live tables, which can then go their own way without a copy."""
    names = {table: f"{table}_{suffix}" for table in tables}
    for table, name in names.items():
        publish(spark, name, table_location(spark, tables[table]))
    return names
