"""Ranked search of all documents for a set of query texts, term owner by term owner.

Documents are indexed in blocks. The terms of the queries are dealt to owners, the rarest terms to
the first one, so that all owners hold about as many postings. A bundle of queries then passes
through the owners one after another. For every block it carries the scores gathered so far, and
each owner adds what its terms contribute. All numbers are integers, so the order of adding doesn't
matter.

A document is carried on only while it can still be among the best: its score plus the most that the
remaining terms can add must reach the current last place within its block. As rare terms weigh most
and come first, few documents are left when the postings of frequent terms arrive. The bound is safe,
so the result is that of scoring every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm.text import documents
from plinth.operators.joins import join_small
from plinth.plans.common import materialize

BEST = 10
OWNERS = 4
#: Queries that pass together through the owners.
BUNDLE = 256
#: Bounds of a block: documents, and occurrences of query terms after which it is closed.
BLOCK_DOCUMENTS, BLOCK_TERMS = 16_384, 4_000_000
#: Query terms held by a task at once; more of them take more passes over the documents.
TERMS_AT_ONCE = 1_000_000
#: Above the share of a term's weight that one document can earn, in millionths.
_FULL = 1_000_000
_NO_ID = -(1 << 63)
#: ASCII letters and digits and all other characters make up terms; A to Z are lower-cased.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_PART_BYTES = 1 << 20


def _terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, a part of the text at a time."""
    data, start = (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES), 0
    while start < len(data):
        end = data.find(b" ", start + _PART_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """``query`` and ``term``, once for each query and term it holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = sorted({t for part in _terms(value.as_py()) for t in part})
                yield pa.RecordBatch.from_arrays([pa.array([query] * len(found), pa.int64()), pa.array(found, pa.binary())], names=["query", "term"])

    return queries.select(F.col(key).alias("query"), text).mapInArrow(run, "query bigint, term binary").distinct()


def _index(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Postings of numbered ``terms`` for each block of documents.

    ``docs`` and ``counts`` pack the positions of documents in the block and how often each holds the
    term. The row with term 0 has the ids of all documents with a term, in order, and their lengths.
    ``n_docs`` counts documents, ``n_terms`` their terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def rows(block: int, ids: list[int], lengths: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        order = np.argsort(np.array(ids, np.int64), kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        pairs = np.concatenate([(f << 32) | p for f, p in zip(found, place)])
        pairs, times = np.unique(pairs, return_counts=True)
        numbers, starts = np.unique(pairs >> 32, return_index=True)
        where, lengths = pairs & 0xFFFFFFFF, np.array(lengths, np.int64)
        packed = [(0, np.array(ids, np.int64)[order], lengths[order], len(ids), int(lengths.sum()))]
        parts = zip(numbers.tolist(), np.split(where, starts[1:]), np.split(times, starts[1:])) if len(numbers) else ()
        packed += [(n, w.astype(np.int32), t.astype(np.int32), len(w), int(t.sum())) for n, w, t in parts]
        columns = list(zip(*((block, n, w.tobytes(), t.tobytes(), a, b) for n, w, t, a, b in packed)))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64()))],
            names=["block", "term", "docs", "counts", "n_docs", "n_terms"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, get = TaskContext.get().partitionId() << 32, shared.value.get
        ids, lengths, found, held = [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n, hits = 0, []
                for part in _terms(text.as_py()):
                    n += len(part)
                    hits.append(np.fromiter(filter(None, map(get, part)), np.int64))
                if not n:
                    continue
                ids.append(doc)
                lengths.append(n)
                found.append(np.concatenate(hits))
                held += len(found[-1])
                if len(ids) == BLOCK_DOCUMENTS or held >= BLOCK_TERMS:
                    yield rows(number, ids, lengths, found)
                    number, ids, lengths, found, held = number + 1, [], [], [], 0
        if ids:
            yield rows(number, ids, lengths, found)

    schema = "block bigint, term int, docs binary, counts binary, n_docs bigint, n_terms bigint"
    return docs.mapInArrow(run, schema)


def _add(n_docs: int, n_terms: int, last: bool):
    """The work of one owner on one bundle and block: add contributions and keep who can still win."""
    results = [("bundle", pa.int32()), ("block", pa.int64()), ("query", pa.int64()), ("docs", pa.binary()), ("scores", pa.binary())]

    def run(key: tuple, carried: pa.Table, postings: pa.Table) -> pa.Table:
        rows = postings.to_pylist()
        queries, rest, ids, lengths = next(
            (np.array(r["queries"]), np.array(r["weights"]), np.frombuffer(r["docs"], np.int64), np.frombuffer(r["counts"], np.int64))
            for r in rows
            if r["term"] == 0
        )
        order = np.argsort(queries)
        queries, rest = queries[order], rest[order]
        scores = np.zeros((len(queries), len(ids)), np.int64)
        for r in carried.to_pylist():
            at = np.searchsorted(queries, r["query"])
            scores[at, np.frombuffer(r["docs"], np.int32)] = np.frombuffer(r["scores"], np.int64)
        m = 10 + (90 * lengths * n_docs) // n_terms
        for r in rows:
            if r["term"]:
                docs, times = np.frombuffer(r["docs"], np.int32), np.frombuffer(r["counts"], np.int32).astype(np.int64)
                share = r["weights"][0] * ((1_000_000_000 * times) // (1000 * times + 8 * m[docs]))
                for at in np.searchsorted(queries, r["queries"]):
                    scores[at, docs] += share
        out = []
        for query, more, row in zip(queries.tolist(), rest.tolist(), scores):
            least = np.partition(row, -BEST)[-BEST] if len(row) > BEST else 0
            kept = np.flatnonzero((row > 0) & (row + more >= least))
            if last:  # ids are in order within a block, so equal scores go by id
                kept = kept[np.argsort(-row[kept], kind="stable")[:BEST]]
            if len(kept):
                places = ids[kept] if last else kept.astype(np.int32)
                out.append((key[0].as_py(), key[1].as_py(), query, places.tobytes(), row[kept].tobytes()))
        columns = zip(*out) if out else [[]] * len(results)
        return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(results, columns)})

    return run


def _unpack(found: DataFrame) -> DataFrame:
    """``query``, ``doc`` and ``score`` from the packed results of the last owner."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, docs, scores in zip(*(batch.column(c).to_pylist() for c in ("query", "docs", "scores"))):
                values = np.frombuffer(docs, np.int64), np.frombuffer(scores, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values[0]), query)), *map(pa.array, values)], names=["query", "doc", "score"])

    return found.select("query", "docs", "scores").mapInArrow(run, "query bigint, doc bigint, score bigint")


def search(df: DataFrame, queries: DataFrame, text: str = "text", key: str = "doc_id", query_key: str = "item_id") -> DataFrame:
    """The ``BEST`` documents for each query text: ``query_key``, ``rank``, ``key`` and ``score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A to Z in lower case. A
    term that few documents hold weighs more, and the score grows slower with each further occurrence
    and in longer documents. Equal scores are ranked by ``key``. Keys are integers; rows of ``queries``
    with one key are one query with all their terms, also those with a null key. Documents without a
    common term are not listed, so null and empty texts on either side give nothing.
    """
    spark = df.sparkSession
    docs = df.select(F.coalesce(F.col(key).cast("long"), F.lit(_NO_ID)).alias("_id"), F.col(text).alias("_text"))
    asked = queries.select(F.coalesce(F.col(query_key).cast("long"), F.lit(_NO_ID)).alias("_query"), F.col(text).alias("_text"))
    asked, _ = materialize(_query_terms(asked, "_query", "_text"), "query-terms")

    n_passes = math.ceil(asked.select("term").distinct().count() / TERMS_AT_ONCE) or 1
    numbered, parts, base = None, [], 0
    for i in range(n_passes):
        some = asked.where(F.pmod(F.xxhash64("term"), F.lit(n_passes)) == i).select("term").distinct()
        terms = {bytes(r.term): n for n, r in enumerate(some.toLocalIterator(), 1)}
        postings = _index(docs, {t: n + base for t, n in terms.items()})
        parts.append(materialize(postings if i == 0 else postings.where("term > 0"), "postings")[0])
        names = spark.createDataFrame(list((bytearray(t), n + base) for t, n in terms.items()), "term binary, number int")
        numbered = names if numbered is None else numbered.unionByName(names)
        base += len(terms)
    index = parts[0]
    for part in parts[1:]:
        index = index.unionByName(part)

    sizes, _ = materialize(index.groupBy("term").agg(F.sum("n_docs").alias("df"), F.sum("n_terms").alias("n")), "term-sizes")
    n_docs, n_terms = sizes.where("term = 0").agg(F.max("df"), F.max("n")).first()
    schema = f"{query_key} {queries.schema[query_key].dataType.simpleString()}, rank int, {key} {df.schema[key].dataType.simpleString()}, score bigint"
    if not n_docs:
        return spark.createDataFrame([], schema)
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1))).cast("long")
    held = sizes.where("term > 0").select("term", "df", F.greatest(weight, F.lit(0)).alias("weight"))
    # Owners take ranges of document counts with about equal sums of postings, rare terms first.
    by_count = held.groupBy("df").agg(F.sum("df").alias("_n")).withColumn("_upto", F.sum("_n").over(Window.orderBy("df")))
    total = F.max("_upto").over(Window.partitionBy())
    owners = by_count.select("df", F.least(F.floor((F.col("_upto") - F.col("_n")) * OWNERS / total), F.lit(OWNERS - 1)).cast("int").alias("owner"))
    held = held.join(owners, "df")

    n_bundles = math.ceil(asked.select("query").distinct().count() / BUNDLE) or 1
    bundle = F.pmod(F.xxhash64("query"), F.lit(n_bundles)).cast("int").alias("bundle")
    wanted = asked.join(numbered, "term").select("query", F.col("number").alias("term"), bundle).join(held, "term")
    wanted, _ = materialize(wanted, "weighted-terms")
    by_term = wanted.groupBy("bundle", "owner", "term").agg(
        F.collect_list("query").alias("queries"), F.array(F.first("weight")).alias("weights")
    )
    found = None
    for owner in range(OWNERS):
        rest = F.sum(F.when(F.col("owner") > owner, F.col("weight") * _FULL).otherwise(0)).cast("long")
        bounds = wanted.groupBy("bundle", "query").agg(rest.alias("rest")).groupBy("bundle")
        heads = bounds.agg(F.collect_list(F.struct("query", "rest")).alias("_q")).select(
            F.lit(0).alias("term"), "bundle", F.col("_q.query").alias("queries"), F.col("_q.rest").alias("weights")
        )
        here = heads.unionByName(by_term.where(F.col("owner") == owner).drop("owner"))
        sent = join_small(index.select("block", "term", "docs", "counts"), here, ["term"], measure=True)
        if found is None:
            found = spark.createDataFrame([], "bundle int, block bigint, query bigint, docs binary, scores binary")
        work = found.groupBy("bundle", "block").cogroup(sent.groupBy("bundle", "block"))
        added = work.applyInArrow(_add(n_docs, n_terms, owner == OWNERS - 1), found.schema)
        found, _ = materialize(added, "bundle-scores")

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    best = _unpack(found).withColumn("rank", place).where(F.col("rank") <= BEST)
    real = lambda c: F.when(F.col(c) != _NO_ID, F.col(c))
    return best.select(
        real("query").cast(queries.schema[query_key].dataType).alias(query_key),
        "rank",
        real("doc").cast(df.schema[key].dataType).alias(key),
        "score",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to see where its wording may come from."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return search(documents(spark, data_dir), benchmark)
