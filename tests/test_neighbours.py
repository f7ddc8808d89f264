"""Nearest neighbours and comparable prices against looking at every pair."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import DATA_ROOT
from plinth.operators import neighbours
from plinth.plans.comparables import comparable_price_estimates
from plinth.plans.models import current_versions


def test_neighbours_equal_all_pairs(spark, monkeypatch):
    """Dense and empty regions, equal distances, a crowded place and a group with few candidates."""
    for name, value in {"SAMPLE_PLACES": 200, "BOX_PLACES": 15, "SEARCHES_AT_ONCE": 20, "BOXES_AT_ONCE": 2, "CLOSE_BOXES": 5}.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(4)
    xy = np.concatenate([rng.normal(0, 0.01, (250, 2)), rng.uniform(-9, 9, (80, 2)), rng.integers(3, 8, (120, 2)), np.full((60, 2), 5.5)])
    group = np.where(np.arange(len(xy)) % 100 == 0, 2, 1)
    points = [(int(g), float(x), float(y), i * 7 % 1000, float(i)) for i, (g, (x, y)) in enumerate(zip(group, xy))]
    places = [p[:3] for p in points] + [(3, 0.0, 0.0), (1, 100.0, -100.0)]
    schema = "group int, x double, y double"
    got = neighbours.nearest_neighbours(spark.createDataFrame(places, schema), spark.createDataFrame(points, f"{schema}, id bigint, value double"), 7)
    found = {(r.group, r.x, r.y): [(b.d, b.id, b.value) for b in r.best] for r in got.collect()}
    assert found.keys() == set(places)
    for (g, x, y), best in found.items():
        pairs = sorted(((x - px) * (x - px) + (y - py) * (y - py), i, v) for pg, px, py, i, v in points if pg == g)
        assert best == pairs[:7]


def test_places_are_compared_with_few_boxes(monkeypatch):
    """The boxes to visit are the right ones, though a place is not held against all of them."""
    rng = np.random.default_rng(5)
    boxes, compared = neighbours.Boxes(rng.normal(0, 1, (20_000, 2)), 20), []
    x, y = rng.normal(0, 1, (2, 3000))
    reach, seen = np.full(3000, 1e-4), np.arange(3000) % 2
    far = boxes.distances(x, y, np.arange(len(boxes.borders)))
    expected = [[int(d.argmin())] if not s else np.flatnonzero(d <= 1e-4)[np.argsort(d[d <= 1e-4], kind="stable")][1:9].tolist() for d, s in zip(far, seen)]
    plain = neighbours.Boxes.distances
    monkeypatch.setattr(neighbours.Boxes, "distances", lambda *a: compared.append((found := plain(*a)).size) or found)
    rows = pa.RecordBatch.from_pydict({"group": np.ones(3000, np.int32), "x": x, "y": y, "reach": reach, "seen": seen})
    (got,) = neighbours._next_boxes({1: boxes})(iter([rows]))
    assert got.column("boxes").to_pylist() == expected
    assert len(boxes.borders) > 1000 and sum(compared) < 100 * len(x)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_comparable_prices_equal_all_pairs(spark, scale):
    folder = os.path.join(DATA_ROOT, scale)
    rows = current_versions(spark.read.parquet(f"{folder}/listing_records.parquet")).toPandas()
    rows = rows.assign(area=rows["square_ft"] / 10.764, price=rows["price_lacs"] * 100000 / 94.94)
    rows = rows[rows["bhk_no"].notna() & (rows["area"] > 0) & rows["longitude"].notna() & rows["latitude"].notna()]
    rows = rows[(rows["longitude"] != 0) & (rows["latitude"] != 0)].reset_index(drop=True)
    got = {r.listing_id: r for r in comparable_price_estimates(spark, folder).collect()}
    assert got.keys() == set(rows["listing_id"])
    x, y, ids, rooms = (rows[c].to_numpy() for c in ("longitude", "latitude", "listing_id", "bhk_no"))
    price, area = rows["price"].to_numpy(), rows["area"].to_numpy()
    for i in range(len(rows)):
        far = (x - x[i]) * (x - x[i]) + (y - y[i]) * (y - y[i])
        able = np.flatnonzero((rooms == rooms[i]) & ~np.isnan(price) & (ids != ids[i]))
        near = able[np.lexsort((ids[able], far[able]))[:10]]
        r = got[ids[i]]
        assert r.n_comparables == len(near)
        assert r.actual == (None if np.isnan(price[i]) else pytest.approx(price[i]))
        assert r.estimate == (pytest.approx(area[i] * np.median(price[near] / area[near])) if len(near) else None)


def test_no_listings_have_no_estimates(spark, tmp_path):
    spark.read.parquet(os.path.join(DATA_ROOT, "odd", "listing_records.parquet")).where(F.lit(False)).write.parquet(f"{tmp_path}/listing_records.parquet")
    assert comparable_price_estimates(spark, str(tmp_path)).collect() == []
