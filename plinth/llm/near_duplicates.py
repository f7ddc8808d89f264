"""Near-duplicate documents: an exact Jaccard join of word shingles by universe partition.

Two sets with a Jaccard similarity of 0.8 or more differ in at most a ninth of their joint size.
All shingles are hashed into segments, more of them than a pair of a size band may differ in, so
similar sets agree on whole segments, and those serve as index keys. A few segments more than
needed are made, and each set leaves out as many of its most frequent ones: empty segments and
those of a passage that many documents share. Sets that share a key are compared by a bitmap that bounds
their difference from below; what it leaves over is decided by the sets themselves.

A group that is too large for one task is cut into blocks. First each block meets one chosen block,
which joins nearly all members of a group of near copies; then only those that still stand apart
from the largest component meet all blocks. No link between components is lost. Work grows with
the group times the number of blocks that stand apart: little for near copies, up to the square of
the group where most members only look alike.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.operators.components import connected_components
from plinth.llm.text import documents
from plinth.operators.joins import BROADCAST_ROW_LIMIT
from plinth.plans.common import materialize

SHINGLE_WORDS = 5
#: Documents whose keys are counted to tell frequent keys; only the speed depends on them.
SAMPLE_DOCUMENTS = 4000
#: Documents in a block of a group that is compared by texts, and shingles in one.
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 2_000_000
#: Documents in a block of those that share a key, compared by bitmaps.
BLOCK_KEYS = 10_000
BITMAP_BYTES = 32
#: Sets under one key that are compared pair by pair; of more sets, each that still stands apart
#: is compared with all others.
SMALL_GROUP = 16
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _bands() -> list[int]:
    """Smallest set size of each band; the next band starts at 1.25 ** 2 times the size."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, starts[-1] * 25 // 16))
    return starts


BANDS = _bands()


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Shingles(dict):
    """Distinct shingle hashes of texts; as a dict, it keeps the hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Sorted hashes of all five-word shingles; of a shorter text, one for all its words."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        w = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        width = min(SHINGLE_WORDS, len(w))
        n = len(w) - width + 1
        h = np.full(n, width, np.uint64)
        for i in range(width):
            h = _mixed(h * _ODD + w[i : i + n])
        return np.unique(h)


def segment_keys(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Index keys of a set, for its own size band and the next one where a partner may be.

    ``frequent`` holds sorted keys known to be common. In each band the set leaves out as many
    keys as there are spare segments: empty and frequent ones first, the others by value. All sets use
    the same order, so the rarest key that two similar sets share is left out by neither.
    """
    n, out = len(shingles), []
    band = bisect_left(BANDS, n + 1) - 1
    for b in (band, band + 1):
        if b > band and 5 * n < 4 * BANDS[b]:
            break
        differ = 2 * (BANDS[b + 1] - 1) // 9
        spare = 2 + differ // 5 if differ else 0
        segments = differ + 1 + spare
        sums = np.zeros(segments, np.uint64)
        np.add.at(sums, ((shingles >> np.uint64(20)) % np.uint64(segments)).astype(np.int64), _mixed(shingles + _ODD))
        keys = _mixed(sums * _ODD + np.arange(segments, dtype=np.uint64) + np.uint64(b << 40))
        if spare:
            place = np.searchsorted(frequent, keys)
            common = frequent[np.minimum(place, len(frequent) - 1)] == keys if len(frequent) else np.zeros(segments, bool)
            keys = keys[np.lexsort((keys, common | (sums == 0)))][:-spare]
        out.append(keys)
    return np.concatenate(out)


def parity_bitmap(shingles: np.ndarray, size: int) -> bytes:
    """``size`` bytes with a bit for each hash bucket, set if it holds an odd number of shingles.

    Each shingle that only one of two sets has flips one bit, so two bitmaps differ in no more bits
    than the sets have different shingles.
    """
    odd = np.bincount((shingles & np.uint64(8 * size - 1)).astype(np.int64), minlength=8 * size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _folded(bitmap: bytes, size: int) -> np.ndarray:
    """The bitmap of the same set with fewer buckets: halves lie over each other."""
    bits = np.frombuffer(bitmap, np.uint64).reshape(-1, size // 8)
    return np.bitwise_xor.reduce(bits, axis=0)


def _with_keys(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``id``, ``content``, ``n_shingles``, two bitmaps and index ``keys`` of each row with a ``text``.

    ``bitmap`` has a fixed size; ``wide`` has about a bit per shingle and serves where many sets
    share a key.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles()
        for batch in batches:
            sizes, bitmaps, wide, keys = [], [], [], [np.empty(0, np.uint64)]
            for text in batch.column("text"):
                found = shingles.of(text.as_py())
                sizes.append(len(found))
                bitmaps.append(parity_bitmap(found, BITMAP_BYTES))
                wide.append(parity_bitmap(found, max(BITMAP_BYTES, 1 << (len(found) // 8).bit_length())))
                keys.append(segment_keys(found, shared.value) if len(found) else keys[0])
            ends = pa.array(np.cumsum([*map(len, keys)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys).view(np.int64)))
            made = [pa.array(sizes, pa.int64()), pa.array(bitmaps, pa.binary()), pa.array(wide, pa.binary()), lists]
            names = ["id", "content", "n_shingles", "bitmap", "wide", "keys"]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("content"), *made], names=names)

    fields = "id bigint, content binary, n_shingles bigint, bitmap binary, wide binary, keys array<bigint>"
    return texts.select("id", "content", "text").mapInArrow(run, fields)


def _frequent_keys(texts: DataFrame, rows: int) -> np.ndarray:
    share = min(1.0, SAMPLE_DOCUMENTS / max(rows, 1))
    sample = texts.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 60)) < int(share * (1 << 60)))
    keys = _with_keys(sample, np.empty(0, np.uint64)).select(F.explode("keys").alias("key"))
    common = keys.groupBy("key").count().filter("count > 3").select("key")
    return np.sort(np.array([r["key"] for r in common.toLocalIterator()], np.int64).view(np.uint64))


def _linked_groups(n: int, similar_to: Callable[[int], np.ndarray]) -> np.ndarray:
    """Group number of each of ``n`` items, where similar ones are in one group.

    ``similar_to`` compares one item with all. Items of the largest group need no turn of their
    own: a link from them to another group shows in the turn of that group's items.
    """
    group, waiting = np.arange(n), np.ones(n, bool)
    while True:
        rest = np.flatnonzero(waiting & (group != np.bincount(group).argmax()))
        if not len(rest):
            return group
        waiting[rest[0]] = False
        linked = np.unique(group[similar_to(rest[0])])
        if len(linked) > 1:
            group[np.isin(group, linked)] = linked[0]


def _similar_groups(sets: list[np.ndarray]) -> np.ndarray:
    """Group number of each set, where sets with a similarity of 0.8 or more are in one group."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum([0, *sizes[:-1]])
    _, entries = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(entries.max() + 1, np.int32)

    def similar_to(i: int) -> np.ndarray:
        own = entries[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        both = np.add.reduceat(marked[entries], starts)
        marked[own] = 0
        return 100 * both >= 80 * (sizes + sizes[i] - both)

    return _linked_groups(len(sets), similar_to)


def _possible_links(key: np.ndarray, ids: np.ndarray, sizes: np.ndarray, bitmaps: np.ndarray) -> np.ndarray:
    """Rows ``a, b, compared`` that connect the sets under each key which bitmaps cannot tell apart.

    Rows are sorted by key. Similar sets differ in at most a ninth of their joint size. Where
    ``compared`` is 0, the row stands for a chain of pairs and not for the two sets themselves.
    """

    def close(x: np.ndarray, y: np.ndarray, joint_size: np.ndarray) -> np.ndarray:
        return 9 * np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64) <= joint_size

    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    counts = np.diff(np.r_[starts, len(key)])
    end, place = np.repeat(starts + counts, counts), np.arange(len(key))
    narrow = [x if len(x) == BITMAP_BYTES else _folded(x, BITMAP_BYTES).tobytes() for x in bitmaps]
    bits = np.frombuffer(b"".join(narrow), np.uint64).reshape(-1, BITMAP_BYTES // 8)
    small, found = np.repeat(counts <= SMALL_GROUP, counts), [np.empty((0, 3), np.int64)]
    for distance in range(1, SMALL_GROUP):
        i = place[small & (place + distance < end)]
        i = i[close(bits[i], bits[i + distance], sizes[i] + sizes[i + distance])]
        a, b = ids[i], ids[i + distance]
        found.append(np.stack([np.minimum(a, b), np.maximum(a, b), np.ones_like(a)], axis=1))
    for start, n in zip(starts[counts > SMALL_GROUP], counts[counts > SMALL_GROUP]):
        rows = np.arange(start, start + n)
        width = min(map(len, bitmaps[rows]))
        wide, total = np.stack([_folded(x, width) for x in bitmaps[rows]]), sizes[rows]
        group = _linked_groups(n, lambda i, wide=wide, total=total: close(wide, wide[i], total + total[i]))
        found.append(np.stack([ids[rows], ids[start + group], np.zeros_like(rows)], axis=1))
    pairs = np.concatenate(found)
    return np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)


def _links_by_key(rows: DataFrame) -> DataFrame:
    """Candidate links ``a``, ``b`` from rows of ``key``, ``id``, ``n_shingles``, ``bitmap``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            numbers = [batch.column(c).to_numpy() for c in ("key", "id", "n_shingles")]
            numbers.append(batch.column("bitmap").to_numpy(zero_copy_only=False))
            now = numbers if left is None else [np.concatenate(x) for x in zip(left, numbers)]
            cut = np.searchsorted(now[0], now[0][-1])  # the last key may go on in the next batch
            left = [x[cut:] for x in now]
            if cut:
                yield as_batch(_possible_links(*(x[:cut] for x in now)))
        if left is not None:
            yield as_batch(_possible_links(*left))

    def as_batch(pairs: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, i]) for i in range(3)], names=["a", "b", "compared"])

    by_key = rows.repartition("key").sortWithinPartitions("key")
    return by_key.mapInArrow(run, "a bigint, b bigint, compared bigint").distinct()


def _closer_links(links: DataFrame, keyed: DataFrame) -> DataFrame:
    """Drop compared links whose wide bitmaps differ in more bits than similar sets can."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for size, x, y in zip(*(batch.column(c).to_pylist() for c in ("size", "wide_a", "wide_b"))):
                width = min(len(x), len(y))
                keep.append(9 * int(np.bitwise_count(_folded(x, width) ^ _folded(y, width)).sum()) <= size)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a, b = (keyed.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("wide").alias(f"wide_{x}")) for x in "ab")
    pairs = links.filter("compared = 1").join(a, "a").join(b, "b")
    pairs = pairs.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("size"), "wide_a", "wide_b")
    return pairs.mapInArrow(run, "a bigint, b bigint").union(links.filter("compared = 0").select("a", "b"))


def _verified_links(texts: DataFrame, slots: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join the truly similar ones among texts of the same group and slot."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        shingles = Shingles()
        groups = _similar_groups([shingles.of(t) for t in rows["text"]])
        ids = rows["id"].to_numpy()
        first = pd.Series(ids).groupby(groups).transform("min").to_numpy()
        return pd.DataFrame({"a": ids, "b": first})[ids != first]

    # Three integers a row: a few tens of MB at most are broadcast, more is joined by a shuffle.
    small = F.broadcast(slots) if slots.count() <= BROADCAST_ROW_LIMIT else slots
    return texts.select("id", "text").join(small, "id").groupBy("group", "slot").applyInPandas(run, "a bigint, b bigint")


def _block(salt: int, blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.col(blocks) if isinstance(blocks, str) else blocks)


def _first_slots(members: DataFrame) -> DataFrame:
    """Deal members ``id`` of a ``group``, cut into ``blocks``, to a ``slot`` for each task.

    Block 0 goes to every other block.
    """
    others = F.when(_block(0, "blocks") == 0, F.sequence(F.lit(1).cast("bigint"), F.col("blocks") - 1))
    slots = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.coalesce(others, F.array(_block(0, "blocks")))
    )
    return members.select("*", F.explode(slots).alias("slot"))


def _remaining_slots(members: DataFrame, components: DataFrame) -> DataFrame:
    """Deal the members of cut groups again, so that all that stand apart meet the whole group.

    Those outside a group's largest component form blocks of their own, and each meets all blocks.
    Of two members in different components at least one is outside, so no link is missed.
    """
    cut = members.filter("blocks > 1").join(components.withColumnRenamed("node", "id"), "id", "left")
    cut = cut.withColumn("component", F.coalesce("component", "id"))
    counts = cut.groupBy("group", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("group").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("all"), F.max("n").alias("in_largest")
    )
    apart = largest.filter("all > in_largest").select("group", "largest", ((F.col("all") - F.col("in_largest")) / F.col("all")).alias("share"))
    placed = cut.join(apart, "group").withColumn("rows", F.ceil(F.col("share") * F.col("blocks")))
    every_row = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("rows") - 1), lambda r: r * F.col("blocks") + _block(0, "blocks"))
    every_block = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda b: _block(1, "rows") * F.col("blocks") + b
    )
    slots = F.when(F.col("component") == F.col("largest"), every_row).otherwise(F.array_union(every_row, every_block))
    return placed.select(*members.columns, F.explode(slots).alias("slot"))


def _key_members(keyed: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``id``, key as ``group``, ``n`` and ``blocks`` of the documents that share a key with others.

    Frequent keys are counted before they are shuffled; the others are small enough for a window.
    """
    keys = keyed.select(F.explode("keys").alias("group"), "id")
    table = pa.table({"group": pa.array(frequent.view(np.int64))})
    common = F.broadcast(keyed.sparkSession.createDataFrame(table))
    counts = keys.join(common, "group").groupBy("group").agg(F.count("*").alias("n"))
    rare = keys.join(common, "group", "left_anti").withColumn("n", F.count("*").over(Window.partitionBy("group")))
    members = rare.unionByName(keys.join(F.broadcast(counts), "group")).filter("n > 1")
    return members.withColumn("blocks", F.ceil(F.col("n") / BLOCK_KEYS))


def _candidate_parts(keyed: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``id``, ``group`` and ``blocks``: documents that may be similar belong to one group."""
    members, _ = materialize(_key_members(keyed, frequent), "shared-keys")

    def links_within(slots: DataFrame) -> DataFrame:
        known = slots.join(keyed.select("id", "n_shingles", "bitmap", "wide"), "id")
        bitmap = F.when(F.col("n") > SMALL_GROUP, F.col("wide")).otherwise(F.col("bitmap"))
        key = F.when(F.col("blocks") == 1, F.col("group")).otherwise(F.xxhash64("group", "slot"))
        links = _links_by_key(known.select(key.alias("key"), "id", "n_shingles", bitmap.alias("bitmap")))
        return _closer_links(materialize(links, "key-links")[0], keyed)

    parts = _linked_components(members, links_within)
    sized = parts.select(F.col("node").alias("id"), F.col("component").alias("group")).join(keyed.select("id", "n_shingles"), "id")
    share = F.count("*") / BLOCK_DOCUMENTS + F.sum("n_shingles") / BLOCK_SHINGLES
    sizes = sized.groupBy("group").agg(F.ceil(share).alias("blocks"))
    return sized.select("id", "group").distinct().join(sizes, "group")


def _linked_components(members: DataFrame, links_within: Callable[[DataFrame], DataFrame], known: DataFrame | None = None) -> DataFrame:
    """Components of the links that ``links_within`` finds among members of a slot, and ``known`` ones."""
    links, _ = materialize(links_within(_first_slots(members)), "first-links")
    links = links if known is None else links.union(known)
    components = connected_components(links)
    if members.filter("blocks > 1").isEmpty():
        return components
    slots, _ = materialize(_remaining_slots(members, components), "remaining-slots")
    return components if slots.isEmpty() else connected_components(links.union(links_within(slots)))


def _without(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """``texts`` but for the rows that ``copies`` names by ``id`` and ``content``.

    The texts stay where they are unless there are very many copies. Rows with equal ids are told apart by
    a 64-bit hash of their content.
    """
    marks = copies.select("id", F.xxhash64("content").alias("mark")).distinct()
    small = F.broadcast(marks) if copies.count() <= BROADCAST_ROW_LIMIT else marks
    return texts.withColumn("mark", F.xxhash64("content")).join(small, ["id", "mark"], "left_anti").drop("mark")


def near_duplicate_groups(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_shingles`` and ``component_id`` for every row of ``df``, next to its id.

    Rows link when the Jaccard similarity of their sets of lower-cased five-word shingles is at
    least 0.8; ``component_id`` is the smallest id reachable by links. Texts without words link
    with nothing. Equal texts are compared once. Ids are integers. Rows with equal ids and different
    texts stand for one document: what links with one of the texts is in the component of all that
    have words. Rows with a null id have no component.
    """
    texts = df.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.unhex(F.sha2("text", 256)))
    worded = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    rows, _ = materialize(texts.select("id", "content", worded.alias("worded")), "contents")
    first = rows.groupBy("content").agg(F.min("id").alias("first"))
    copies, _ = materialize(rows.join(first, "content").filter("id != first"), "copies")
    single = _without(texts, copies)

    frequent = _frequent_keys(single, rows.count())
    keyed, _ = materialize(_with_keys(single, frequent), "segment-keys")
    parts, _ = materialize(_candidate_parts(keyed, frequent), "candidate-parts")
    several = rows.groupBy("id").agg(F.min("content").alias("a"), F.max("content").alias("b")).filter("a != b")
    same_id = copies.filter("worded").join(several.select("id"), "id", "left_semi").select(F.col("id").alias("a"), F.col("first").alias("b"))
    labels = _linked_components(parts, lambda slots: _verified_links(texts.filter(worded), slots), same_id)

    classes = keyed.groupBy("content").agg(F.max("n_shingles").alias("n_shingles"), F.min("id").alias("node")).join(labels, "node", "left")
    found = rows.join(classes, "content")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, so that one of each group can be kept."""
    return near_duplicate_groups(documents(spark, data_dir))
