"""Exact nearest neighbours in the plane, within groups.

The plane is cut into boxes that hold about equally many places, small ones where places are dense. A
place looks through the box nearest to it first; the farthest neighbour found there bounds the search,
and only boxes that reach within that distance are looked through after it, nearest first. Mostly one
box is enough. The cuts come from a bounded sample, which affects only how even the boxes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.operators.joins import join_small
from plinth.session import new_output_dir

#: Places in the sample that the boxes are cut from, places a box should hold, and most boxes.
SAMPLE_PLACES, BOX_PLACES, MOST_BOXES = 200_000, 2000, 20_000
#: Boxes that a place visits in one round after its first, and searches of one box in one task.
BOXES_AT_ONCE, SEARCHES_AT_ONCE = 8, 50_000
#: Boxes listed as close to each.
CLOSE_BOXES = 32
_CELLS = 4_000_000


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Boxes:
    """Boxes that cover the plane, the cuts that lead to each, and which boxes are close to which.

    ``borders`` has a row ``x0, y0, x1, y1`` for each box, numbered from ``first``. A box holds at most
    ``most`` of the points if they differ.
    """

    def __init__(self, points: np.ndarray, most: float, first: int = 0) -> None:
        borders, cuts = [], []
        open_ = [(points, (-np.inf, -np.inf, np.inf, np.inf), None)]
        while open_:
            inside, box, parent = open_.pop()
            if parent is not None:
                cuts[parent[0]][parent[1]] = len(cuts)
            for axis in np.argsort(inside.min(axis=0) - inside.max(axis=0)) if len(inside) > most else ():
                at = float(np.median(inside[:, axis]))
                left = inside[:, axis] < at
                if left.any():
                    low, high = list(box), list(box)
                    low[axis + 2] = high[axis] = at
                    open_ += [(inside[left], tuple(low), (len(cuts), 2)), (inside[~left], tuple(high), (len(cuts), 3))]
                    cuts.append([int(axis), at, 0, 0])
                    break
            else:
                cuts.append([-1, 0.0, len(borders), len(borders)])
                borders.append(box)
        self.first, self.borders = first, np.array(borders)
        self.axis, self.at, self.low, self.high = (np.array(c) for c in zip(*cuts))
        self.close, self.gap = self._close_boxes()

    def _close_boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """The boxes closest to each, in order of number, and the squared distance to the next one."""
        x0, y0, x1, y1 = self.borders.T
        n, close, gap = len(x0), [], []
        if n <= CLOSE_BOXES:
            return np.tile(np.arange(n, dtype=np.int32), (n, 1)), np.full(n, np.inf)
        for part in _in_parts(x0, n):
            dx = np.maximum(np.maximum(x0 - x1[part, None], x0[part, None] - x1), 0)
            dy = np.maximum(np.maximum(y0 - y1[part, None], y0[part, None] - y1), 0)
            far = dx * dx + dy * dy
            order = np.argpartition(far, CLOSE_BOXES, axis=1)
            close.append(np.sort(order[:, :CLOSE_BOXES], axis=1).astype(np.int32))
            gap.append(np.take_along_axis(far, order[:, CLOSE_BOXES : CLOSE_BOXES + 1], axis=1)[:, 0])
        return np.concatenate(close), np.concatenate(gap)

    def holding(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The box that holds each place, found by following the cuts."""
        node = np.zeros(len(x), np.int64)
        while True:
            axis = self.axis[node]
            inner = axis >= 0
            if not inner.any():
                return self.low[node]
            down = np.where(np.where(axis == 0, x, y) < self.at[node], self.low[node], self.high[node])
            node = np.where(inner, down, node)

    def distances(self, x: np.ndarray, y: np.ndarray, boxes: np.ndarray) -> np.ndarray:
        """Squared distances from each place to some boxes, the same for all places or a row for each."""
        x0, y0, x1, y1 = np.moveaxis(self.borders[boxes], -1, 0)
        dx = np.maximum(np.maximum(x0 - x[:, None], x[:, None] - x1), 0)
        dy = np.maximum(np.maximum(y0 - y[:, None], y[:, None] - y1), 0)
        return dx * dx + dy * dy


def _make_boxes(candidates: DataFrame) -> dict[int, Boxes]:
    """Boxes for each group, numbered over all groups."""
    sizes = {r["group"]: r["n"] for r in candidates.groupBy("group").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    share = min(1.0, SAMPLE_PLACES / max(total, 1))
    drawn = F.pmod(F.xxhash64(F.lit(7), "x", "y"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = candidates.where(drawn).select("group", "x", "y").toPandas()
    points = {k: v[["x", "y"]].to_numpy() for k, v in sample.groupby("group")}
    most, boxes, number = max(BOX_PLACES, total / MOST_BOXES) * share, {}, 0
    for group in sizes:
        boxes[group] = Boxes(points.get(group, np.zeros((0, 2))), max(most, 1.0), number)
        number += len(boxes[group].borders)
    return boxes


def _in_parts(x: np.ndarray, width: int) -> Iterator[slice]:
    step = max(1, _CELLS // max(width, 1))
    return (slice(i, i + step) for i in range(0, len(x), step))


def _place_in_boxes(boxes: dict[int, Boxes]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, rows in batch.groupby("group"):
                held = boxes[group].holding(rows["x"].to_numpy(), rows["y"].to_numpy())
                yield rows.assign(box=(boxes[group].first + held).astype(np.int32))

    return run


def _next_boxes(boxes: dict[int, Boxes]):
    """Add ``boxes``, those that a place must still look through: none when it is done.

    Mostly the boxes close to the one that holds the place are all that its reach can touch. Only
    places with a longer reach are compared with every box.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("group").to_numpy(zero_copy_only=False)
            x, y, reach, seen = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("x", "y", "reach", "seen"))
            found: list[list[int]] = [[]] * len(x)

            def choose(at: np.ndarray, group: Boxes, numbers: np.ndarray) -> None:
                far = group.distances(x[at], y[at], numbers)
                numbers = np.broadcast_to(numbers, far.shape)
                for i in np.flatnonzero((seen[at] == 0) | ((far <= reach[at, None]).sum(axis=1) > seen[at])):
                    row, near, place = numbers[i], far[i], at[i]
                    if seen[place] == 0:
                        found[place] = [group.first + int(row[near.argmin()])]
                    else:
                        within = np.flatnonzero(near <= reach[place])
                        order = within[np.argsort(near[within], kind="stable")]
                        found[place] = (group.first + row[order[seen[place] : seen[place] + BOXES_AT_ONCE]]).tolist()

            for name in set(groups.tolist()) & boxes.keys():
                group, rows = boxes[name], np.flatnonzero(groups == name)
                held = group.holding(x[rows], y[rows])
                near = np.where(seen[rows] == 0, 0, reach[rows]) < group.gap[held]
                near |= group.gap[held] == np.inf
                for part in _in_parts(rows[near], group.close.shape[1]):
                    choose(rows[near][part], group, group.close[held[near][part]])
                for part in _in_parts(rows[~near], len(group.borders)):
                    choose(rows[~near][part], group, np.arange(len(group.borders)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], names=[*batch.schema.names, "boxes"])

    return run


def _search(k: int):
    """The ``k`` nearest points of one box for each searching place."""

    def run(places: pa.Table, points: pa.Table) -> pa.Table:
        # In order of id, the first of equally far points is the one to take.
        points = points.sort_by("id")
        px, py = points["x"].to_numpy(), points["y"].to_numpy()
        x, y, n = places["x"].to_numpy(), places["y"].to_numpy(), min(k, len(points))
        chosen, distances = np.zeros((len(x), n), np.int64), np.zeros((len(x), n))
        for part in _in_parts(x, len(px)) if n else ():
            dx, dy = x[part, None] - px, y[part, None] - py
            far = dx * dx + dy * dy
            near = far <= np.partition(far, n - 1, axis=1)[:, n - 1 : n]
            for i in np.flatnonzero(near.sum(axis=1) > n):
                able = np.flatnonzero(near[i])
                near[i, able[np.argsort(far[i, able], kind="stable")[n:]]] = False
            able = np.nonzero(near)[1].reshape(-1, n)
            there = np.take_along_axis(far, able, axis=1)
            order = np.argsort(there, axis=1, kind="stable")
            chosen[part], distances[part] = np.take_along_axis(able, order, axis=1), np.take_along_axis(there, order, axis=1)
        taken = points.select(["id", "value"]).take(pa.array(chosen.ravel())).combine_chunks()
        columns = [pa.array(distances.ravel()), *[pa.concat_arrays(taken[c].chunks) if taken[c].num_chunks else pa.array([], t) for c, t in (("id", pa.int64()), ("value", pa.float64()))]]
        best = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * n, pa.int32()), pa.StructArray.from_arrays(columns, ["d", "id", "value"]))
        return pa.table([places["group"].cast(pa.int32()), places["x"], places["y"], best], names=["group", "x", "y", "best"])

    return run


def nearest_neighbours(places: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates nearest to each distinct place, within its group.

    ``places`` has ``group`` (int), ``x`` and ``y``; ``candidates`` also ``id`` (bigint) and ``value``. No
    null or NaN among the first four. The result has one row per place with ``best``, an array of ``d`` (the
    squared distance), ``id`` and ``value`` in order of distance and then id. A place counts as its own
    neighbour where it holds candidates. Of candidates at one place only the first ``k`` can matter, so a
    place that holds a third of all rows costs no more than others. There should be few groups.
    """
    first = F.row_number().over(Window.partitionBy("group", "x", "y").orderBy("id"))
    kept = candidates.select("group", "x", "y", "id", "value").withColumn("_rank", first).where(F.col("_rank") <= k)
    kept = _written(kept.drop("_rank"), "neighbour-candidates")
    boxes = _make_boxes(kept)
    points = _written(kept.mapInPandas(_place_in_boxes(boxes), "group int, x double, y double, id bigint, value double, box int"), "neighbour-boxes")

    best = "array<struct<d: double, id: bigint, value: double>>"
    state = places.select("group", "x", "y").distinct().withColumns({"best": F.array().cast(best), "seen": F.lit(0)})
    done = None
    while True:
        # Until k neighbours are known, every box is near enough.
        reach = F.when(F.size("best") == k, F.element_at("best", -1)["d"]).otherwise(F.lit(float("inf")))
        planned = state.withColumn("reach", reach).mapInArrow(
            _next_boxes(boxes), f"group int, x double, y double, best {best}, seen int, reach double, boxes array<int>"
        )
        planned = _written(planned, "neighbour-rounds")
        ended = planned.where(F.size("boxes") == 0).select("group", "x", "y", "best")
        done = ended if done is None else done.unionByName(ended)
        active = planned.where(F.size("boxes") > 0)
        if active.isEmpty():
            return done
        visits = active.select("group", "x", "y", F.explode("boxes").alias("box"))
        # A box that very many places look through is searched by several tasks.
        parts = visits.groupBy("box").agg((F.floor(F.count(F.lit(1)) / SEARCHES_AT_ONCE) + 1).cast("int").alias("_parts"))
        parts = _written(parts, "neighbour-parts")
        spread = join_small(visits, parts, ["box"], small_rows=2 * MOST_BOXES)
        spread = spread.withColumn("part", F.pmod(F.xxhash64("x", "y"), F.col("_parts")).cast("int")).drop("_parts")
        copies = join_small(points, parts, ["box"], small_rows=2 * MOST_BOXES)
        copies = copies.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
        found = spread.groupBy("box", "part").cogroup(copies.groupBy("box", "part"))
        found = found.applyInArrow(_search(k), f"group int, x double, y double, best {best}").withColumn("seen", F.lit(0))
        before = active.select("group", "x", "y", "best", (F.col("seen") + F.size("boxes")).alias("seen"))
        state = before.unionByName(found).groupBy("group", "x", "y").agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best"), F.max("seen").alias("seen")
        )
