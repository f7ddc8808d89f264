"""Token sequences of fixed length, cut from the concatenation of all documents.

The first pass turns each document into token ids and adds up the tokens of each partition. The sums
before a partition tell where its documents stand in the whole, so the second pass cuts them into
sequences without moving a row. Only the last sequence is not full. A document that crosses a border
leaves a piece on either side.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plinth.llm.text import documents
from plinth.llm.token_counts import byte_characters
from plinth.operators.joins import join_small
from plinth.plans.common import materialize

SEQUENCE_TOKENS = 1024
#: Closes every document.
SEPARATOR = 0
#: How byte-level vocabularies of this family split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 20
_BORDER = re.compile(r"(?<=\S)(?=\s)")


class ByteLevelEncoder:
    """Token ids of whole texts from a byte-level vocabulary in JSON.

    The ids are those of the tokenizers library without added special tokens, from a faster encoder
    that reads the same vocabulary. It gives up on white space of about a million characters; such
    parts go to the library itself.
    """

    def __init__(self, definition: str) -> None:
        self.definition, self.plain = definition, None
        vocabulary = json.loads(definition)
        special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        byte = {c: i for i, c in enumerate(byte_characters())}
        ranks = {bytes(byte[c] for c in t): i for t, i in vocabulary["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate([np.array(self._part(p), "<u4") for p in self._parts(text)])

    def _part(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            self.plain = self.plain or Tokenizer.from_str(self.definition)
            return self.plain.encode(text, add_special_tokens=False).ids

    @staticmethod
    def _parts(text: str) -> Iterator[str]:
        """Parts of a long text; no token spans the end of a word before white space."""
        start = 0
        while len(text) - start > PART_CHARS and (border := _BORDER.search(text, start + PART_CHARS)):
            yield text[start : border.start()]
            start = border.start()
        yield text[start:]


def encode_documents(df: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``ids``, ``doc_tokens`` and the place of each document: ``part`` and ``first`` within it.

    ``ids`` holds little-endian 32-bit numbers and ends with the separator; a null text is empty.
    """
    with open(tokenizer, encoding="utf-8") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = ByteLevelEncoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                rows = batch.slice(i, 1000)
                ids = [np.append(encoder.encode(t.as_py() or ""), np.uint32(SEPARATOR)) for t in rows.column("_text")]
                lengths = np.array([len(x) for x in ids], np.int64)
                firsts = first + np.cumsum(lengths) - lengths
                first += int(lengths.sum())
                columns = [rows.column("_key"), pa.array([x.tobytes() for x in ids], pa.binary()), lengths, firsts]
                columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns] + [pa.array([part] * len(ids), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "ids", "doc_tokens", "first", "part"])

    kind = df.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, ids binary, doc_tokens bigint, first bigint, part int"
    return df.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(run, schema)


def pack_documents(
    df: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Cut all documents, end to end, into sequences of ``length`` tokens; one row for each piece.

    A piece holds ``length`` tokens (``ids``) of its document after the first ``start``, and stands at
    ``offset`` in sequence ``sequence_id``. Every document ends with a separator, so an empty or null
    text is one token. Only the last sequence may be shorter. ``tokenizer`` is the path of a byte-level
    vocabulary in JSON. Repeated rows are packed each time; no documents give no pieces.
    """
    encoded, _ = materialize(encode_documents(df, tokenizer, text, key), "encoded-documents")
    sums = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each partition of the first pass.
    offsets, _ = materialize(sums.select("part", F.coalesce(before, F.lit(0)).alias("_before")), "partition-offsets")
    placed = join_small(encoded, offsets, ["part"], small_rows=offsets.count())
    at, end = F.col("_before") + F.col("first"), F.col("_before") + F.col("first") + F.col("doc_tokens")
    sequences = F.sequence(F.floor(at / length), F.floor((end - 1) / length))
    cut = placed.select(key, "ids", "doc_tokens", at.alias("_at"), end.alias("_end"), F.explode(sequences).alias("sequence_id"))
    start = F.greatest(F.col("_at"), F.col("sequence_id") * length)
    stop = F.least(F.col("_end"), (F.col("sequence_id") + 1) * length)
    n = (stop - start).cast("int")
    return cut.select(
        key,
        (start - F.col("_at")).alias("start"),
        (stop - start).alias("length"),
        F.substring("ids", ((start - F.col("_at")) * 4 + 1).cast("int"), n * 4).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (start - F.col("sequence_id") * length).alias("offset"),
    )


def document_pieces(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens, a checksum for each piece.

    The vocabulary defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(documents(spark, data_dir), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
