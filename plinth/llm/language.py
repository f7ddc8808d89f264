"""Language identification by compression.

A text takes the fewest bytes when it is compressed with a dictionary of its own language. Each
language has a zstandard dictionary of raw sample text; the smallest result names the language.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm.text import add_text_results, documents
from plinth.plans.common import materialize

#: Bounds of the training sample: excerpts for each language and characters for each excerpt.
SAMPLE_TEXTS = 40
EXCERPT_CHARS = 1000
#: Texts are compressed in pieces of this many bytes, so that long ones do not learn from themselves.
PIECE_BYTES = 4096
MIN_MARGIN = 0.02
UNKNOWN = "und"
LEVEL = 6
_NO_LETTERS = re.compile(r"[\W\d_]+")
_LETTER = regex.compile(r"\p{L}")


def training_excerpts(labelled: DataFrame, text: str = "text", lang: str = "lang", seed: int = 5) -> DataFrame:
    """Excerpts of up to ``SAMPLE_TEXTS`` distinct texts per language, those with the lowest hashes.

    An excerpt starts anywhere in its text. Copies count once, and every language with a usable text is drawn from. Rows with a null text
    or language, or without a letter, are left out.
    """
    usable = labelled.filter(F.col(lang).isNotNull() & _has_letter(text))
    rows = usable.select(F.col(lang).alias("lang"), F.xxhash64(F.lit(seed), text).alias("draw"), F.col(text).alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    lowest = rows.select("lang", "draw").distinct().withColumn("rank", rank).filter(F.col("rank") <= SAMPLE_TEXTS)
    drawn, _ = materialize(lowest.drop("rank"), "language-draw")
    found = rows.join(F.broadcast(drawn), ["lang", "draw"])
    start = F.pmod("draw", F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1).cast("int") + 1
    return found.groupBy("lang", "draw").agg(F.min(F.substring("text", start, F.lit(EXCERPT_CHARS))).alias("excerpt"))


def _letters(text: str) -> bytes:
    """Lower-cased words with one space between them: signs say little about the language."""
    return _NO_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "surrogatepass")


def _has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def train_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Raw dictionary content for each language, about 40,000 characters each."""
    excerpts: dict[str, list[bytes]] = {}
    for row in training_excerpts(labelled, text, lang).orderBy("lang", "draw", "excerpt").toLocalIterator():
        excerpts.setdefault(row["lang"], []).append(_letters(row["excerpt"]))
    return {k: b" ".join(v) for k, v in excerpts.items()}


def predict_language(
    df: DataFrame, dictionaries: dict[str, bytes], text: str = "text", min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row.

    ``score`` is the part of the bytes that the best dictionary saves against the second best, 0
    to 1; below ``min_margin`` the prediction is marked as rejected. A text that is null or has no
    letter, and every text when there are no dictionaries, is ``und`` with score 0. Of equally good
    languages the first by name is taken. No rows give no predictions.
    """
    shared = df.sparkSession.sparkContext.broadcast(dictionaries)

    def make() -> Callable[[str | None], tuple]:
        compressors = {}
        for name, content in sorted(shared.value.items()):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            compressors[name] = zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False).compress

        def compute(value: str | None) -> tuple:
            data = _letters(value or "")
            if not compressors or not value or not _LETTER.search(value):
                return UNKNOWN, 0.0, True
            pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
            sizes = sorted((sum(len(c(p)) for p in pieces), name) for name, c in compressors.items())
            margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
            return sizes[0][1], margin, margin < min_margin

        return compute

    return add_text_results(df, text, "lang_pred string, score double, rejected boolean", make)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones.

    Documents whose checksum of the id leaves remainder 2 by 4 are held out to measure accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = documents(spark, data_dir).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    dictionaries = train_dictionaries(docs.filter(~F.col("held_out")))
    predicted = predict_language(docs.select("doc_id", "held_out", "text"), dictionaries)
    return predicted.select("doc_id", "held_out", "lang_pred", "score", "rejected")
