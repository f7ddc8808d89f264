"""Trie of the common beginnings of conversations, with totals for every subtree.

A node stands for the conversations that start with the same turns. Nodes are found without
comparing texts: a node's name is the exclusive-or of 128-bit hashes of its turns and their places.

Subtree totals are added up band by band. A node sends its values only to its ancestors within a
band of ``BAND`` levels. The nodes on the borders between bands form a trie of their own, ``BAND``
times less deep, whose totals are found in the same way; each then reaches the ancestors in the band
above it. A row is copied fewer than ``BAND`` times, and the rounds grow with the logarithm of the
depth, so a conversation of a million turns takes five of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.operators.ordering import running_totals
from plinth.plans.common import materialize

BAND = 16
#: Conversation ids joined into one piece of text before they are hashed in order.
IDS_AT_ONCE = 4096
#: Characters of a text that decide the order of turns with equal numbers; after them its hash does.
_HEAD_CHARS = 64


def _turn_nodes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node`` and ``size`` of every turn; ``node`` names all turns up to it."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    coded = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.left(text, F.lit(_HEAD_CHARS)).alias("_head"),
        *[F.xxhash64(F.lit(seed), role, text).alias(f"_t{seed}") for seed in (0, 1)],
        F.octet_length(text).cast("long").alias("size"),
    )
    placed = running_totals(coded, ["conv_id"], ["turn", "role", "_head", "_t0"], {"depth": ("sum", F.lit(1).cast("long"))})
    hashes = {f"_n{seed}": ("bit_xor", F.xxhash64(F.lit(seed), "depth", "_t0", "_t1")) for seed in (0, 1)}
    named = running_totals(placed.drop("turn", "role", "_head"), ["conv_id"], ["depth"], hashes)
    return materialize(named.select("conv_id", "depth", F.struct("_n0", "_n1").alias("node"), "size"), "trie-turns")[0]


def _ancestors(chain: DataFrame) -> DataFrame:
    """``node`` and ``above``, the nodes over it within its band, from ``conv_id``, ``level``, ``node``.

    The node on the upper border counts to the band, the root of the trie (level 0) does not appear.
    """
    bands = F.array_distinct(F.array(F.floor((F.col("level") - 1) / BAND), F.floor(F.col("level") / BAND)))
    split = chain.withColumn("_band", F.explode(bands))
    over = Window.partitionBy("conv_id", "_band").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    listed = split.withColumn("above", F.collect_list("node").over(over)).where(F.col("level") > F.col("_band") * BAND)
    return listed.groupBy("node").agg(F.first("above").alias("above"))


def _below(chain: DataFrame, values: DataFrame, names: Sequence[str]) -> DataFrame:
    """Sums of ``names`` over all nodes under each node, itself left out; nodes without any are absent."""
    sums = [F.sum(c).cast("long").alias(c) for c in names]
    above, _ = materialize(_ancestors(chain), "trie-bands")
    sent = values.join(above, "node").select(F.explode("above").alias("node"), *names)
    inside, _ = materialize(sent.groupBy("node").agg(*sums), "trie-band-totals")
    border = chain.where(F.col("level") % BAND == 0).withColumn("level", (F.col("level") / BAND).cast("long"))
    if chain.where(F.col("level") > BAND).isEmpty():
        return inside
    roots = border.select("node").distinct()
    # What lies under a border node: its own band first, then the bands under that.
    own = roots.join(inside, "node", "left").fillna(0, list(names))
    deeper = _below(border, own, names)
    whole, _ = materialize(own.unionByName(deeper).groupBy("node").agg(*sums), "trie-border-totals")
    raised = whole.join(above, "node").select(F.explode("above").alias("node"), *names)
    inner = inside.unionByName(raised).groupBy("node").agg(*sums).join(roots, "node", "left_anti")
    return inner.unionByName(whole)


def _id_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its ``conv_id`` values, ascending and joined by commas.

    Ids are sorted over all tasks and joined to pieces there; only the pieces of a node, one for
    some thousand ids, are then hashed one after another.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = []
            for a, b, conv in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "conv_id"))):
                if not rows or rows[-1][:2] != [a, b] or len(rows[-1][3]) == IDS_AT_ONCE:
                    rows.append([a, b, conv, []])
                rows[-1][3].append(str(conv))
            columns = [[r[i] for r in rows] for i in range(3)] + [[",".join(r[3]) for r in rows]]
            yield pa.RecordBatch.from_pydict(dict(zip(("a", "b", "first", "ids"), columns)))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if node == (a, b):
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, state.hexdigest())])

    def _digests(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], names=list(kinds))

    flat = ends.select(F.col("node._n0").alias("a"), F.col("node._n1").alias("b"), "conv_id")
    n = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = flat.repartitionByRange(n, "a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    pieces, _ = materialize(ordered.mapInArrow(join, "a bigint, b bigint, first bigint, ids string"), "trie-ends")
    grouped = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first")
    hashed = grouped.mapInArrow(digest, "a bigint, b bigint, ends_sha256 string")
    return hashed.select(F.struct(F.col("a").alias("_n0"), F.col("b").alias("_n1")).alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``. Turns are ordered by their
    number, a null first, equal numbers by role and text; null roles and texts count as empty, and
    turns without a conversation are left out. ``conversations`` may name more conversations, which
    have no turns.

    A node is named by its smallest member ``conv_id`` and its ``depth``, its number of turns.
    ``parent_conv_id`` names the node one turn shorter, ``n_convs`` counts members, ``n_children`` and
    ``n_leaves`` the nodes right under it and the childless ones in its subtree. ``saved_tokens`` adds
    up, over the subtree, the bytes of each node's last text times its members but one: what storing
    common beginnings once would save. ``ends_sha256`` is a digest of the members that end here.
    Without any conversation there is no row.
    """
    steps = _turn_nodes(turns)
    last = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    zero = F.lit(0).cast("long")
    root = F.struct(zero.alias("_n0"), zero.alias("_n1"))
    if conversations is not None:
        others = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
        last = others.join(last, "conv_id", "full").select("conv_id", F.coalesce("node", root).alias("node"))
    ends, _ = materialize(last, "trie-members")

    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    top = top.select(root.alias("node"), zero.alias("depth"), "conv_id", "n_convs", zero.alias("size"))
    found = steps.groupBy("node").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("size").alias("size")
    )
    nodes, _ = materialize(top.unionByName(found), "trie-nodes")

    # The smallest member of a node passes through all nodes above it, so its own turns name the parent.
    before = steps.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    linked = nodes.join(before, ["conv_id", "depth"], "left").withColumn(
        "parent", F.when(F.col("depth") > 0, F.coalesce("parent", root))
    )
    linked, _ = materialize(linked, "trie-links")
    children = linked.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    known = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    known = known.withColumns(
        {"_leaf": (F.col("n_children") == 0).cast("long"), "_saved": (F.col("n_convs") - 1) * F.col("size")}
    )
    known, _ = materialize(known, "trie-values")

    names = ["_leaf", "_saved"]
    values = known.select("node", *names)
    under = _below(steps.select("conv_id", F.col("depth").alias("level"), "node"), values.where(F.col("node") != root), names)
    # The root is over all nodes, also those in deeper bands.
    all_under = values.where(F.col("node") != root).agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in names])
    under = under.unionByName(all_under.select(root.alias("node"), *names))
    totals = values.unionByName(under).groupBy("node").agg(F.sum("_leaf").alias("n_leaves"), F.sum("_saved").alias("saved_tokens"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = linked.select("node", "parent").join(parents, "parent", "left").drop("parent")
    result = known.join(totals, "node").join(named, "node").join(_id_digests(ends), "node", "left")
    return result.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
