"""Current listings that advertise the same home under different ids."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.units import nan_to_null
from plinth.operators.components import connected_components
from plinth.operators.joins import join_small
from plinth.plans.common import materialize
from plinth.plans.models import current_versions
from plinth.sources.tables import listing_records

#: How far apart two listings of one home may lie, and by what share of the larger area they may differ.
MOST_DEGREES, MOST_AREA_SHARE = 0.001, 0.02
#: Listings of a cell from which on only those at its borders are compared, and how many a task reduces at once.
CROWDED, PART_ROWS = 50, 20_000

_MEASURES = ["longitude", "latitude", "square_ft"]
_CELL = ["bhk_no", "_cx", "_cy", "_ca"]
# Cells are a little smaller than the tolerance, so that all listings of a cell match in double arithmetic.
_CELLS_PER_TOLERANCE = 1 + 1e-6
_REACH = 1 + 1e-8


def _outermost(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows that no other row surpasses in all three measures, toward any of the eight corners."""
    points, keep = rows[_MEASURES].to_numpy(), np.zeros(len(rows), bool)
    for signs in product((-1, 1), repeat=3):
        toward = points * signs
        left = np.argsort(-toward.sum(axis=1))
        while len(left):
            keep[left[0]] = True
            left = left[(toward[left] > toward[left[0]]).any(axis=1)]
    return rows[keep]


def _border_listings(rows: DataFrame) -> DataFrame:
    """The listings of each cell that can decide whether it touches another cell.

    Whether two cells hold a match depends only on the listings closest to each other's side. In crowded
    cells the rest is left out, first within parts of the cell and then within the whole.
    """
    few, many = rows.where(F.col("n") <= CROWDED), rows.where(F.col("n") > CROWDED)
    for size in (PART_ROWS, PART_ROWS * 500):
        part = F.pmod(F.xxhash64("listing_id"), F.floor(F.col("n") / size) + 1)
        many = many.groupBy("node", part.alias("_part")).applyInPandas(_outermost, rows.schema)
    return few.unionByName(many)


def same_homes(listings: DataFrame) -> DataFrame:
    """``home_id`` and ``n_listings`` for each ``listing_id``, which must be unique.

    Two listings match with equal ``bhk_no``, longitude and latitude at most 0.001 apart and areas at most
    2 % of the larger one apart; listings joined by a chain of matches are one home, named by its smallest
    id. A listing without bedrooms, area or position (null, NaN or 0) is a home of its own.

    Listings are put into cells in which all match each other. Only cells are linked, through the listings
    at their borders, so a place that holds a large part of all listings is never compared pair by pair.
    """
    known = listings.select("listing_id", "bhk_no", *[nan_to_null(c).alias(c) for c in _MEASURES])
    able = F.col("bhk_no").isNotNull() & (F.col("square_ft") > 0) & (F.col("longitude") != 0) & (F.col("latitude") != 0)
    units = {
        "_cx": F.col("longitude") / MOST_DEGREES,
        "_cy": F.col("latitude") / MOST_DEGREES,
        "_ca": F.log("square_ft") / -math.log(1 - MOST_AREA_SHARE),
    }
    cells_of = {c: F.floor(u * _CELLS_PER_TOLERANCE) for c, u in units.items()}
    known, _ = materialize(known.withColumn("_able", F.coalesce(able, F.lit(False))).withColumns(cells_of), "home-listings")
    placed = known.where("_able").drop("_able")
    cells, _ = materialize(placed.groupBy(*_CELL).agg(F.min("listing_id").alias("node"), F.count(F.lit(1)).alias("n")), "home-cells")
    rows, _ = materialize(join_small(placed, cells, _CELL), "home-rows")

    borders, _ = materialize(_border_listings(rows), "home-borders")
    near = borders.select("bhk_no", *_MEASURES, "node", F.struct("_cx", "_cy", "_ca").alias("_own"))
    for c, u in units.items():
        ends = [F.floor((u + way * _REACH) * _CELLS_PER_TOLERANCE) for way in (-1, 1)]
        near = near.withColumn(c, F.explode(F.sequence(*ends)))
    # Each pair of cells is looked at from one side only.
    near = near.where(F.struct("_cx", "_cy", "_ca") > F.col("_own")).drop("_own")
    a, b = near.alias("a"), borders.alias("b")
    close = [F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) <= MOST_DEGREES for c in _MEASURES[:2]]
    areas = [F.col("a.square_ft"), F.col("b.square_ft")]
    alike = F.abs(areas[0] - areas[1]) <= MOST_AREA_SHARE * F.greatest(*areas)
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in _CELL]
    matches = a.join(b, [*same_cell, *close, alike]).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))

    linked = connected_components(matches)
    homes = join_small(cells.select("node", "n"), linked, ["node"], how="left").withColumn("home_id", F.coalesce("component", "node"))
    sizes = homes.groupBy("home_id").agg(F.sum("n").alias("n_listings"))
    homes = join_small(homes.select("node", "home_id"), sizes, ["home_id"])
    found = join_small(rows.select("listing_id", "node"), homes, ["node"]).select("listing_id", "home_id", "n_listings")
    alone = known.where("NOT _able").select("listing_id", F.col("listing_id").alias("home_id"), F.lit(1).cast("long").alias("n_listings"))
    return found.unionByName(alone)


def same_home_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home that each current listing advertises, so that counts and models can take each home once."""
    records = listing_records(spark, data_dir).select("listing_id", "updated_at", "bhk_no", *_MEASURES)
    return same_homes(current_versions(records))
