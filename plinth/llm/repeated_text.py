"""Removal of repeated passages with partial suffix sorting by bucket-pointer refinement.

A passage of fifty bytes that also starts in an earlier document is removed. Windows of fifty
bytes are first keyed by the smallest hash among their short substrings, which depends on nothing
else, so equal windows meet under one key. The text around shared keys is then sorted: buckets of
equal eight-byte starts are refined by the buckets found further on, first eight, then sixteen
bytes away and so on, until a bucket holds equal windows only.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm.text import documents
from plinth.plans.common import materialize
from plinth.session import new_output_dir

WINDOW = 50
GRAM = 16
#: Bytes of text that a task sorts at a time; only one key with more text than this takes more.
SORT_BYTES = 6 << 20
#: Memory for the segments that a task remembers while it cuts documents; only speed depends on it.
MET_BYTES = 64 << 20
_EMPTY = np.empty(0, np.int64)


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number."""
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view(np.uint64)[:, 0]


def window_keys(data: np.ndarray) -> np.ndarray:
    """A key for each window of fifty bytes: the smallest hash of its sixteen-byte substrings."""
    if len(data) < WINDOW:
        return _EMPTY
    eight = _eight_bytes(data)
    h = eight[:-8] * np.uint64(0x9E3779B97F4A7C15) + (eight[8:] ^ (eight[8:] >> np.uint64(29)))
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    width, wanted = 1, WINDOW - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        h = np.minimum(h[:-step], h[step:])
        width += step
    return h.view(np.int64)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each run of windows with the same key."""
    change = np.flatnonzero(keys[1:] != keys[:-1])
    return np.r_[0, change + 1], np.r_[change, len(keys) - 1]


def equal_windows(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Bucket numbers of the windows at ``starts``, equal for equal windows only."""
    data = np.concatenate([data, np.zeros(2 * WINDOW, np.uint8)])
    bucket = np.unique(_eight_bytes(data), return_inverse=True)[1]
    for offset in (8, 16):
        pairs = bucket[:-offset] * np.int64(len(data)) + bucket[offset:]
        bucket = np.unique(pairs, return_inverse=True)[1]
    pairs = bucket[starts] * np.int64(len(data)) + bucket[starts + WINDOW - 32]
    return np.unique(pairs, return_inverse=True)[1]


def _keys_of_documents(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.unique(window_keys(np.frombuffer(t.as_py(), np.uint8))) for t in batch.column("data")]
            ids = np.repeat(batch.column("id").to_numpy(), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([_EMPTY, *keys])), pa.array(ids)], names=["key", "id"])

    return docs.select("id", "data").mapInArrow(run, "key bigint, id bigint")


def _segments(docs: DataFrame) -> DataFrame:
    """The text around each run of windows whose key is among the ``keys`` of the row.

    Text that the task has already met in a document with a smaller id is repeated for certain.
    It leaves as a span without ``data``, under a key of its own, so a passage that many documents
    share reaches the sort about once from each task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[bytes, int] = {}
        met_bytes = 0
        for batch in batches:
            for i in range(batch.num_rows):
                data, row_id = batch.column("data")[i].as_py(), batch.column("id")[i].as_py()
                keys = window_keys(np.frombuffer(data, np.uint8))
                first, last = _runs(keys)
                shared = np.isin(keys[first], batch.column("keys")[i].values.to_numpy())
                first, end = first[shared], last[shared] + WINDOW
                texts = [data[a:b] for a, b in zip(first.tolist(), end.tolist())]
                known = np.array([met.setdefault(t, row_id) < row_id for t in texts], bool)
                new = np.flatnonzero(~known)
                met.update((texts[k], row_id) for k in new)
                met_bytes += int((end[new] - first[new] + 150).sum())
                if met_bytes > MET_BYTES:
                    met, met_bytes = {}, 0
                spans = _joined(first[known], end[known])
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": np.concatenate([keys[first[new]], spans[0] ^ row_id]),
                        "id": np.full(len(new) + len(spans[0]), row_id),
                        "start": np.concatenate([first[new], spans[0]]),
                        "end": np.concatenate([end[new], spans[1]]),
                        "data": pa.array([texts[k] for k in new] + [None] * len(spans[0]), pa.binary()),
                    }
                )

    fields = "key bigint, id bigint, start bigint, end bigint, data binary"
    return docs.select("id", "data", "keys").mapInArrow(run, fields)


def _joined(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order, with those that touch made one."""
    if not len(start):
        return _EMPTY, _EMPTY
    gap = np.flatnonzero(start[1:] > end[:-1])
    return start[np.r_[0, gap + 1]], end[np.r_[gap, len(end) - 1]]


def _repeats_between(texts: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of each span of windows that a text with a smaller id holds too."""
    lengths = np.array([len(t) for t in texts])
    offsets = np.cumsum(lengths) - lengths
    windows = lengths - WINDOW + 1
    text = np.repeat(np.arange(len(texts)), windows)
    place = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    bucket = equal_windows(np.frombuffer(b"".join(texts), np.uint8), offsets[text] + place)
    smallest = np.full(bucket.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, bucket, ids[text])
    hit = np.flatnonzero(smallest[bucket] < ids[text])
    if not len(hit):
        return _EMPTY, _EMPTY, _EMPTY
    breaks = np.flatnonzero((np.diff(hit) > 1) | (np.diff(text[hit]) > 0))
    a, b = hit[np.r_[0, breaks + 1]], hit[np.r_[breaks, len(hit) - 1]]
    return text[a], place[a], place[b] + WINDOW


def _repeated_spans(segments: pa.Table) -> pa.RecordBatch:
    """Spans of windows that also start in a document with a smaller id, from whole keys.

    Of equal segments, all but those of the smallest id are repeated as a whole. The others are
    sorted only where different segments share their key.
    """
    keys, ids, start, end = (segments.column(c).to_numpy() for c in ("key", "id", "start", "end"))
    encoded = pa.concat_arrays(segments.column("data").chunks).dictionary_encode()
    text = encoded.indices.to_numpy()
    smallest, key_of_text = np.full(len(encoded.dictionary), np.iinfo(np.int64).max), np.empty(len(encoded.dictionary), np.int64)
    np.minimum.at(smallest, text, ids)
    key_of_text[text] = keys
    whole = smallest[text] < ids
    found = [np.stack([ids[whole], start[whole], end[whole]])]

    _, group, texts_of_key = np.unique(key_of_text, return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(texts_of_key[group] > 1)
    if len(mixed):
        number, a, b = _repeats_between(encoded.dictionary.take(pa.array(mixed)).to_pylist(), smallest[mixed])
        rest = np.flatnonzero(~whole)
        rest = rest[np.argsort(text[rest], kind="stable")]
        low, high = (np.searchsorted(text[rest], mixed[number], side) for side in ("left", "right"))
        span = np.repeat(np.arange(len(number)), high - low)
        row = rest[np.arange(len(span)) - np.repeat(np.cumsum(high - low) - high, high - low)]
        found.append(np.stack([ids[row], start[row] + a[span], start[row] + b[span]]))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], names=["id", "start", "end"])


def _spans_by_key(segments: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            yield batch.filter(batch.column("data").is_null()).select(["id", "start", "end"])
            batch = batch.filter(batch.column("data").is_valid())
            for part in (batch.slice(i, 20_000) for i in range(0, batch.num_rows, 20_000)):
                held.append(part)
                several_keys = held[0].column("key")[0] != part.column("key")[-1]
                if several_keys and sum(b.nbytes for b in held) > SORT_BYTES:
                    table = pa.Table.from_batches(held).combine_chunks()
                    keys = table.column("key").to_numpy()
                    cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
                    yield _repeated_spans(table.slice(0, cut))
                    held = table.slice(cut).to_batches()
        if held:
            yield _repeated_spans(pa.Table.from_batches(held))

    return segments.repartition("key").sortWithinPartitions("key").mapInArrow(run, "id bigint, start bigint, end bigint")


def _cut_out(docs: DataFrame) -> DataFrame:
    """Remove the ``spans`` of each row, or everything where ``copy`` is set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                data, copy, spans = (batch.column(c)[i].as_py() for c in ("data", "copy", "spans"))
                if copy and len(data) >= WINDOW:
                    spans = [{"start": 0, "end": len(data)}]
                kept, at, n = [], 0, 0
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    if span["start"] > at or not n:
                        n += 1
                        kept.append(data[at : span["start"]])
                    at = max(at, span["end"])
                kept.append(data[at:])
                rest = b"".join(kept)
                out.append((len(data), len(data) - len(rest), n, rest))
            columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=names) if out else batch.select(["id"])

    fields = "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return docs.select("id", "data", "copy", "spans").mapInArrow(run, fields)


def remove_repeated_text(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``kept`` bytes of every row's text, with ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte is removed that lies in a fifty-byte string which also starts in the text of a row
    with a smaller id. Null texts are empty; texts below fifty bytes stay whole, and so do rows
    with a null id. Ids are integers. The texts are stored once in buckets by id, so that the
    joins with what is found about them do not move them.
    """
    spark = df.sparkSession
    rows = df.select(
        F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data")
    )
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name, folder = f"texts_{uuid.uuid4().hex}", new_output_dir(spark, "texts-by-id")
    rows.write.bucketBy(buckets, "id").option("path", folder).option("compression", "zstd").saveAsTable(name)
    stored = spark.table(name)

    contents = rows.select("id", F.sha2("data", 256).alias("content"))
    first = contents.groupBy("content").agg(F.min("id").alias("first"))
    copies, _ = materialize(contents.join(first, "content").filter("id > first").select("id").distinct(), "copies")
    single = stored.filter("id IS NOT NULL").join(copies, "id", "left_anti")

    same_key = Window.partitionBy("key")
    by_key = _keys_of_documents(single).withColumn("_n", F.count("*").over(same_key))
    shared = by_key.filter("_n > 1").groupBy("id").agg(F.collect_list("key").alias("keys"))
    spans = _spans_by_key(_segments(single.join(shared, "id")))
    found = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    marked = stored.join(found, "id", "left").join(copies.withColumn("copy", F.lit(True)), "id", "left")
    return _cut_out(marked).withColumnRenamed("id", id_column)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are taken out."""
    cleaned = remove_repeated_text(documents(spark, data_dir))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
