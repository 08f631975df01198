"""Fire events: detections that spread over neighbouring places and days.

Each detection lies in a cell of one day and a fiftieth of a degree.  Cells
are linked when their places touch or are the same and their days are at most
two apart, and an event is everything that links connect.  Cells are first
joined inside tiles, whose size in cells is bounded, so that only links
across tile borders are left for the distributed search.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firecube.operators.graph import connected_components
from firecube.operators.joins import star_join
from firecube.plans.facts import FACT_KEYS
from firecube.plans.warehouse import Warehouse
from firecube.session import written

CELLS_PER_DEGREE = 50
DAYS_APART = 2
# A cell is one number: its day, then its row and column from these origins, 16 bits each.  Numbers rise with day, row and column.
ROW_ORIGIN = COLUMN_ORIGIN = 1 << 15
# Cells of a tile along each axis, as powers of two.
TILE_PLACES, TILE_DAYS = 8, 6

# One of each two opposite steps to a neighbouring cell.
STEPS = [(day << 32) + (row << 16) + column
         for day, row, column in product(range(DAYS_APART + 1), (-1, 0, 1), (-1, 0, 1)) if (day, row, column) > (0, 0, 0)]


def cell_of(day: Column, latitude: Column, longitude: Column) -> Column:
    """The number of the cell that holds a detection."""
    row, column = (F.floor(x * F.lit(float(CELLS_PER_DEGREE))) for x in (latitude, longitude))
    return F.shiftleft(F.unix_date(day).cast("bigint"), 32) + F.shiftleft(row + ROW_ORIGIN, 16) + column + COLUMN_ORIGIN


def _day(cell: Column) -> Column:
    return F.date_from_unix_date(F.shiftright(cell, 32).cast("int"))


def _row(cell: Column) -> Column:
    return (F.shiftright(cell, 16).bitwiseAND(0xFFFF) - ROW_ORIGIN).cast("int")


def _column(cell: Column) -> Column:
    return (cell.bitwiseAND(0xFFFF) - COLUMN_ORIGIN).cast("int")


def _tile(cell: Column) -> Column:
    return F.struct(F.shiftright(cell, 32 + TILE_DAYS), F.shiftright(cell, 16 + TILE_PLACES).bitwiseAND(0xFFFF >> TILE_PLACES),
                    F.shiftright(cell, TILE_PLACES).bitwiseAND(0xFFFF >> TILE_PLACES))


def join_cells(cells: np.ndarray) -> np.ndarray:
    """The first cell that each cell is connected to, for sorted distinct cells."""
    pairs = []
    for step in STEPS:
        at = np.searchsorted(cells, cells + step)
        found = np.flatnonzero(cells[np.minimum(at, len(cells) - 1)] == cells + step)
        pairs.append((found, at[found]))
    a, b = (np.concatenate(side) for side in zip(*pairs))
    first = np.arange(len(cells))
    while True:
        low, high = np.minimum(first[a], first[b]), np.maximum(first[a], first[b])
        if np.array_equal(low, high):
            return cells[first]
        np.minimum.at(first, high, low)
        while not np.array_equal(first, first[first]):
            first = first[first]


def _join_tile(tile: pa.Table) -> pa.Table:
    cells = np.sort(tile["cell"].to_numpy())
    return pa.table({"cell": cells, "part": join_cells(cells)})


def cell_events(cells: DataFrame) -> DataFrame:
    """(cell, event) for distinct ``cells`` (cell): the first cell of the event that each belongs to."""
    # Written once, since links across borders look cells up from both sides.
    parts = written(cells.groupBy(_tile(F.col("cell")).alias("tile")).applyInArrow(_join_tile, "cell bigint, part bigint"), "cells")
    near = parts.select("part", "cell", F.explode(F.array(*[F.col("cell") + s for s in STEPS])).alias("near"))
    across = near.where(_tile(F.col("near")) != _tile(F.col("cell"))).select(F.col("part").alias("a"), F.col("near").alias("cell"))
    links = across.join(parts, "cell").select("a", F.col("part").alias("b"))
    roots = connected_components(links).withColumnRenamed("node", "part")
    return parts.join(roots, "part", "left").select("cell", F.coalesce("root", "part").alias("event"))


def detection_events(wh: Warehouse) -> DataFrame:
    """Every located and dated fire fact row: its keys, cell, event, municipality and radiative power.

    Rows without a date or place, or with coordinates off the globe, have no event.
    """
    rows = star_join(wh.fct_queimada, [(wh.dim_data, "id_data", ["date_time_iso"]),
                                       (wh.dim_local_queimada, "id_local", ["latitude", "longitude", "id_municipio"])])
    rows = rows.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        *FACT_KEYS, "id_municipio", "potencia_radiativa_fogo",
        cell_of(F.to_date("date_time_iso"), F.col("latitude"), F.col("longitude")).alias("cell"))
    # Written once, since both the search for events and its result start from them.
    rows = written(rows, "located-fires")
    return rows.join(cell_events(rows.select("cell").distinct()), "cell")


def fire_events(detections: DataFrame) -> DataFrame:
    """One row per event of ``detection_events``: first cell, last day, extent, fires and total power.

    Places are counted as groups.  Each touches few municipalities, so an
    event gathers no more than the distinct sets of them.
    """
    places = detections.groupBy("event", F.col("cell").bitwiseAND(0xFFFFFFFF).alias("place")).agg(
        F.max("cell").alias("last"), F.sort_array(F.collect_set("id_municipio")).alias("towns"),
        F.count(F.lit(1)).alias("n"), F.sum("potencia_radiativa_fogo").alias("power"))
    return places.groupBy("event").agg(
        F.max("last").alias("_last"), F.count(F.lit(1)).alias("n_celulas"),
        F.size(F.array_distinct(F.flatten(F.collect_set("towns")))).cast("bigint").alias("n_municipios"),
        F.sum("n").alias("count_focus"), F.sum("power").alias("potencia_total")).select(
        _day(F.col("event")).alias("inicio"), _row(F.col("event")).alias("celula_i"), _column(F.col("event")).alias("celula_j"),
        _day(F.col("_last")).alias("fim"), "n_celulas", "n_municipios", "count_focus", "potencia_total")
