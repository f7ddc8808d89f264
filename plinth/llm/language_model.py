"""Language-model scores from the counts of all word sequences in a corpus.

The model knows every word, pair and triple of the training texts, so it grows with them. The
probability of a word after its two predecessors mixes the share it has among the words seen there
with its probability after one predecessor, and that with its probability alone; a context seen
rarely passes more weight on to the shorter one.

No machine holds the model. Texts are packed into chunks of bounded size. Each chunk asks for the
counts of its distinct sequences, once each; the questions are dealt out by ranges of a 64-bit hash,
added up there, and the sums sent back to the chunks. A frequent sequence is one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plinth.llm.text import documents
from plinth.plans.common import materialize

#: Tokens after which a chunk is closed; a single longer text makes a longer chunk.
CHUNK_TOKENS = 1_000_000
#: Words held as text at once; they are kept as hashes.
WORDS_AT_ONCE = 100_000
#: Tokens of the corpus for each range of hashes, and the least number of ranges.
RANGE_TOKENS, LEAST_RANGES = 1_000_000, 64
#: Weight of the shorter context, in occurrences of the longer one.
BACKOFF = 100.0
#: Stands for the end of a text; no word is empty.
END = b""
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORD = np.uint64(1)
#: Bits of a sequence's hash that are compared. The others would take a fifth of the shuffled bytes.
_KEPT = ~np.uint64(0xFF)


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z lower-cased, in UTF-8, and the end of the text."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, all their first bytes before all their second ones."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word; each distinct word is hashed once."""
    encoded = pa.array(words, pa.binary()).dictionary_encode()
    distinct = pd.util.hash_array(np.array(encoded.dictionary.to_pylist(), object), categorize=False)
    return distinct[encoded.indices.to_numpy()]


def _chunks(texts: DataFrame, text: str) -> DataFrame:
    """Texts as numbered words, many to a row, with their other columns as an Arrow stream."""

    def chunk(number: int, words: list[np.ndarray], lengths: list[int], parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        hashes, ids = np.unique(np.concatenate(words), return_inverse=True)
        rows, sink = pa.Table.from_batches(parts).drop_columns([text]), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as stream:
            stream.write_table(rows)
        learnt = int(np.array(lengths)[rows["_learn"].to_numpy()].sum())
        packed = (_pack(ids.astype(np.int32)), _pack(hashes), _pack(np.array(lengths, np.int64)))
        values = dict(zip(("ids", "hashes", "lengths", "rows"), (*packed, zstandard.compress(sink.getvalue(), 1))))
        return pa.RecordBatch.from_pylist([{"chunk": number, "n_tokens": len(ids), "n_learnt": learnt} | values])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        words, lengths, parts, waiting, n_words = [], [], [], [], 0
        for batch in batches:
            first = 0
            for i, value in enumerate(batch.column(text), 1):
                found = tokens(value.as_py())
                waiting += found
                lengths.append(len(found))
                n_words += len(found)
                full, ended = n_words >= CHUNK_TOKENS, i == batch.num_rows
                if full or ended or len(waiting) >= WORDS_AT_ONCE:
                    words.append(_hashes(waiting))
                    waiting = []
                if full or ended:
                    parts.append(batch.slice(first, i - first))
                    first = i
                if full:
                    yield chunk(number, words, lengths, parts)
                    number, words, lengths, parts, n_words = number + 1, [], [], [], 0
        if lengths:
            yield chunk(number, words, lengths, parts)

    schema = "chunk bigint, n_tokens bigint, n_learnt bigint, ids binary, hashes binary, lengths binary, rows binary"
    return texts.mapInArrow(run, schema)


def _open(chunk: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]:
    """Of a chunk: the hash of each token, its place in its text, the texts' lengths and other columns."""
    words = _unpack(chunk["hashes"], np.uint64)[_unpack(chunk["ids"], np.int32)]
    lengths = _unpack(chunk["lengths"], np.int64)
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return words, place, lengths, pa.ipc.open_stream(zstandard.decompress(chunk["rows"])).read_all()


def _sequences(words: np.ndarray, place: np.ndarray) -> list[np.ndarray]:
    """Hashes of all words, pairs and triples within texts; those of words are odd, the others even."""
    pairs = words[:-1] * _FACTOR + words[1:]
    triples = pairs[:-1] * _FACTOR + words[2:]
    return [words & _KEPT | _WORD, pairs[place[1:] > 0] & _KEPT, triples[place[2:] > 1] & _KEPT]


def _questions(chunks: DataFrame, bits: int) -> DataFrame:
    """Per chunk and range of hashes: its distinct sequences in order, and how often it trains on each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        for batch in batches:
            for chunk in batch.to_pylist():
                words, place, lengths, rows = _open(chunk)
                learn = np.repeat(rows["_learn"].to_numpy(), lengths)
                asked = np.unique(np.concatenate(_sequences(words, place)))
                learnt, times = np.unique(np.concatenate(_sequences(words[learn], place[learn])), return_counts=True)
                n = np.zeros(len(asked), np.int64)
                n[np.searchsorted(asked, learnt)] = times
                cuts = np.searchsorted(asked, starts)
                out = [
                    {"range": i, "chunk": chunk["chunk"], "asked": _pack(np.diff(a, prepend=np.uint64(0))), "n": _pack(b)}
                    for i, (a, b) in enumerate(zip(np.split(asked, cuts), np.split(n, cuts)))
                    if len(a)
                ]
                kinds = [("range", pa.int32()), ("chunk", pa.int64()), ("asked", pa.binary()), ("n", pa.binary())]
                yield pa.RecordBatch.from_pylist(out, pa.schema(kinds))

    return chunks.mapInArrow(run, "range int, chunk bigint, asked binary, n binary")


def _answer(questions: pa.Table) -> pa.Table:
    """Counts over all chunks for one range, in the order asked; ``n_words`` has its distinct words once."""
    asked = [np.cumsum(_unpack(a, np.uint64), dtype=np.uint64) for a in questions["asked"].to_pylist()]
    n = np.concatenate([_unpack(x, np.int64) for x in questions["n"].to_pylist()])
    distinct, where = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.bincount(where, n).astype(np.int64)
    answers = np.split(total[where], np.cumsum([len(a) for a in asked])[:-1])
    n_words = np.zeros(len(asked), np.int64)
    n_words[0] = np.count_nonzero(total[(distinct & _WORD) > 0])
    return pa.table(
        {
            "range": questions["range"],
            "chunk": questions["chunk"],
            "n": pa.array([_pack(a) for a in answers], pa.binary()),
            "n_words": n_words,
        }
    )


def _probabilities(counts: list[np.ndarray], place: np.ndarray, mass: float) -> tuple[np.ndarray, np.ndarray]:
    """Of each token, alone and after up to two words before it, from the counts of ``_sequences``."""
    one, second, third = counts[0], np.flatnonzero(place > 0), np.flatnonzero(place > 1)
    two = np.zeros(len(one), np.int64)
    two[second] = counts[1]
    alone = (one + 0.5) / mass
    after = alone.copy()
    after[second] = (counts[1] + BACKOFF * after[second]) / (one[second - 1] + BACKOFF)
    after[third] = (counts[2] + BACKOFF * after[third]) / (two[third - 1] + BACKOFF)
    return alone, after


def _score(texts: DataFrame, text: str) -> DataFrame:
    """Scores of the rows marked ``_scored`` under a model of those marked ``_learn``."""
    added = StructType.fromDDL("n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    texts = texts.drop(*[c for c in added.names if c != text])
    chunks, _ = materialize(_chunks(texts, text), "text-chunks")
    size, total = chunks.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_tokens", "n_learnt")]).first()
    bits = (max(LEAST_RANGES, size // RANGE_TOKENS) - 1).bit_length()
    asked = _questions(chunks, bits).groupBy("range")
    answers, _ = materialize(asked.applyInArrow(_answer, "range int, chunk bigint, n binary, n_words bigint"), "sequence-counts")
    mass = total + 0.5 * ((answers.agg(F.sum("n_words")).first()[0] or 0) + 1)

    def run(chunk: pa.Table, answer: pa.Table) -> pa.Table:
        words, place, lengths, rows = _open(chunk.to_pylist()[0])
        sequences = _sequences(words, place)
        where = np.unique(np.concatenate(sequences), return_inverse=True)[1]
        n = np.concatenate([_unpack(x, np.int64) for x in answer.sort_by("range")["n"].to_pylist()])[where]
        counts = np.split(n, np.cumsum([len(s) for s in sequences])[:-1])
        starts = np.cumsum(lengths) - lengths
        alone, after = (np.add.reduceat(np.log10(p), starts) for p in _probabilities(counts, place, mass))
        known = np.add.reduceat((counts[0] > 0).astype(np.int64), starts)
        results = (lengths, known, np.full(len(lengths), total, np.int64), alone, after)
        for name, values in zip(added.names, results):
            rows = rows.append_column(name, pa.array(values))
        return rows.filter(rows["_scored"]).drop_columns(["_learn", "_scored"])

    kept = [f for f in texts.schema if f.name not in (text, "_learn", "_scored")]
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(run, StructType([*kept, *added]))


def score_texts(df: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    ``training`` holds the texts to learn from. ``base_score`` adds the log10 probabilities of the
    single tokens, with half a count added to each; ``score`` is that of the tokens in their
    context. Other columns with these names are replaced. Null and empty texts consist of their end only. Without training texts every token has
    the same probability.
    """
    scored = df.withColumns({"_learn": F.lit(False), "_scored": F.lit(True)})
    learnt = training.select(text).withColumns({"_learn": F.lit(True), "_scored": F.lit(False)})
    return _score(scored.unionByName(learnt, allowMissingColumns=True), text)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of the corpus, learnt from four fifths of it.

    Documents whose checksum of the id leaves remainder 1 by 5 are held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = documents(spark, data_dir).select("doc_id", held_out.alias("held_out"), "text")
    return _score(docs.withColumns({"_learn": ~F.col("held_out"), "_scored": F.lit(True)}), "text")
