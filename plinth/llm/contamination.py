"""Benchmark decontamination with Wu-Manber search for many strings at once.

Benchmark items become windows of thirteen words. Documents are searched for all windows in one
pass: a table of blocks tells how far the search may jump, blocks that end a window lead to a
bucket of candidates, and a direct comparison confirms each occurrence.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.text import add_text_results, documents, lower_ascii, whole_text
from plinth.plans.common import materialize

WINDOW_WORDS = 13
#: A broadcast holds at most about this many bytes of windows; more are searched in further passes.
BLOCK_BYTES = 32 << 20
#: Words are runs of digits, letters a to z and characters outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def spaced_words(text: str | None) -> bytes:
    """The lower-cased words of a text in UTF-8, with one space before, between and after them."""
    found = (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()
    return b" " + b" ".join(found) + b" " if found else b""


class WuManber:
    """Search for many byte strings of similar length."""

    def __init__(self, strings: list[bytes], block: int = 10) -> None:
        self.length = min(map(len, strings))
        self.block = min(block, max(1, self.length // 2))
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, dict[bytes, list[bytes]]] = defaultdict(lambda: defaultdict(list))
        for s in strings:
            for end in range(self.block, self.length + 1):
                part = s[end - self.block : end]
                self.shift[part] = min(self.shift.get(part, self.length), self.length - end)
            head = s[: self.length]
            self.buckets[head[-self.block :]][head].append(s)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Every occurrence, as its start and the string."""
        length, block, shift = self.length, self.block, self.shift.get
        jump, end = length - block + 1, length
        while end <= len(text):
            part = text[end - block : end]
            step = shift(part, jump)
            if step:
                end += step
                continue
            start = end - length
            for s in self.buckets[part].get(text[start:end], ()):
                if text.startswith(s, start):
                    yield start, s
            end += 1


def _searcher(windows: dict[bytes, list[str]]) -> Callable[[bytes], Iterator[tuple[int, bytes]]]:
    """One search for each doubling of window length, as the shortest string limits the jumps."""
    by_length = defaultdict(list)
    for w in windows:
        by_length[len(w).bit_length()].append(w)
    searches = [WuManber(strings) for strings in by_length.values()]
    return lambda text: (found for s in searches for found in s.find(text))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct ``window``, ``item`` pairs; an item of fewer than thirteen words is one window."""
    found = benchmark.select(
        F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"),
        F.regexp_extract_all(lower_ascii(whole_text(text)), F.lit(WORD), F.lit(0)).alias("w"),
    ).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (WINDOW_WORDS - 1), F.lit(1)))
    windows = F.transform(starts, lambda i: F.array_join(F.slice("w", i, WINDOW_WORDS), " "))
    return found.select("item", F.explode(windows).alias("window")).distinct()


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_contamination(
    df: DataFrame, benchmark: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``contaminated`` to every row.

    ``n_hit`` counts the words inside any occurrence of a benchmark window, ``items`` holds the
    sorted ids of the items with an occurring window. A row is contaminated when at least a
    twentieth of its words is hit. Null and empty texts have no words and no hits; an empty
    benchmark hits nothing. Windows are searched in blocks of bounded size, each broadcast; with
    several blocks the rows are written between the passes.
    """
    windows, _ = materialize(benchmark_windows(benchmark), "benchmark-windows")
    size = windows.agg(F.sum(F.octet_length("window") + F.octet_length("item") + 64)).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    spark = df.sparkSession
    df = df.withColumns(
        {"_spans": F.array().cast("array<struct<start:bigint,end:bigint>>"), "_items": F.array().cast("array<string>")}
    )
    # Earlier hits travel with the text, so that one function adds those of the next block.
    for block in range(blocks):
        if block:
            df, _ = materialize(df, "searched-documents")
        table: dict[bytes, list[str]] = defaultdict(list)
        for row in windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).toLocalIterator():
            table[f" {row['window']} ".encode()].append(row["item"])
        df = _search_block(df, text, spark.sparkContext.broadcast(dict(table)))
    hit = F.aggregate("_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    df = df.withColumns({"n_hit": hit, "items": F.array_sort("_items")})
    share = (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    return df.withColumn("contaminated", share).drop("_spans", "_items")


def _search_block(df: DataFrame, text: str, windows) -> DataFrame:
    """Add the word spans and items that one block of windows finds to those found before."""

    def make() -> Callable[[str | None], tuple]:
        search, items = _searcher(windows.value), windows.value

        def compute(value: str | None) -> tuple:
            words = spaced_words(value)
            found = [(start, start + len(w), w) for start, w in search(words)]
            spans, at, n = [], 0, 0
            for start, end in _merged([(a, b - 1) for a, b, _ in found]):
                n += words.count(b" ", at, start)
                spans.append((n, n + words.count(b" ", start, end)))
                at, n = end, spans[-1][1]
            hit = sorted({i for *_, w in found for i in items[w]})
            return max(0, words.count(b" ") - 1), [{"start": a, "end": b} for a, b in spans], hit

        return compute

    found = "n_words bigint, _found array<struct<start:bigint,end:bigint>>, _hit array<string>"
    df = add_text_results(df, text, found, make)
    # Spans of several blocks may overlap: sort them and keep what reaches beyond the ones before.
    spans = F.array_sort(F.concat("_spans", "_found"))
    empty = F.struct(F.lit(0).cast("bigint").alias("end"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("out"))
    joined = F.aggregate(
        spans,
        empty,
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["end"]).alias("end"),
            F.when(
                s["end"] > acc["end"],
                F.concat(acc["out"], F.array(F.struct(F.greatest(s["start"], acc["end"]).alias("start"), s["end"].alias("end")))),
            )
            .otherwise(acc["out"])
            .alias("out"),
        ),
    )["out"]
    merged = F.when(F.size("_spans") == 0, F.col("_found")).when(F.size("_found") == 0, F.col("_spans")).otherwise(joined)
    return df.withColumns({"_spans": merged, "_items": F.array_union("_items", "_hit")}).drop("_found", "_hit")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain benchmark text, and how much, so that they can be left out."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = find_contamination(documents(spark, data_dir).select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
