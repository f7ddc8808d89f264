"""Quality rules: a table of thresholds compiled into one projection of text measures."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.text import documents, whole_text, words

WINDOW_WORDS = 8
SYMBOLS = r"[#*$%&|<>]"
WHITE_SPACE = " \t\n\x0b\f\r"

#: Frequent function words of English, German, French and Spanish. Running text is full of
#: them; menus, keyword lists and generated junk are not.
STOP_WORDS = (
    "the of and to in a is that for it as with was on be by this are at from have or an not".split()
    + "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es".split()
    + "le la les de des et en un une du que qui dans pour par sur est pas au plus".split()
    + "el los las y que del se por con una su para es al lo como más o".split()
)


@dataclass(frozen=True)
class Rule:
    """One row of the threshold table: ``low <= numerator / denominator <= high``."""

    name: str
    numerator: str
    denominator: str
    low: float = 0.0
    high: float = float("inf")


RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.0, high=15.0),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_words", low=0.05),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
)


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows of eight words that occur at least twice.

    Windows are compared by 64-bit hash. Only texts with a repeated window sort their windows
    to find the positions, so the cost stays near linear for ordinary text.
    """
    df = df.withColumn(
        "_windows",
        F.when(
            F.col("n_words") > WINDOW_WORDS,
            F.transform(
                F.sequence(F.lit(1), F.col("n_words").cast("int") - (WINDOW_WORDS - 1)),
                lambda i: F.xxhash64(F.slice("_words", i, WINDOW_WORDS)),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    df = df.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )

    def is_repeated(x: Column, k: Column) -> Column:
        before, after = F.get("_sorted", k - 1)["h"], F.get("_sorted", k + 1)["h"]
        return F.coalesce(x["h"] == before, F.lit(False)) | F.coalesce(x["h"] == after, F.lit(False))

    starts = F.sort_array(F.transform(F.filter("_sorted", is_repeated), lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, i: F.struct(
            (acc["n"] + i + WINDOW_WORDS - F.greatest(i, acc["end"])).alias("n"), (i + WINDOW_WORDS).alias("end")
        ),
    )["n"]
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_windows", "_sorted")


def text_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that rules refer to: counts of words, their characters, symbols, stop
    words, lines with a word, lines equal to an earlier one, and words in repeated windows."""
    df = df.withColumn("_text", whole_text(text)).withColumn("_words", words(F.col("_text")))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    df = df.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS, ""))).cast("long"),
            "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(*dict.fromkeys(STOP_WORDS)))).cast("long"),
            "_lines": lines,
        }
    )
    df = df.withColumns(
        {
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )
    return _repeated_words(df).drop("_text", "_words", "_lines")


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Compile the threshold table into one expression: the names of the rules that a row breaks."""

    def broken(rule: Rule) -> Column:
        top, bottom = F.col(rule.numerator), F.greatest(F.col(rule.denominator), F.lit(1))
        return (top < rule.low * bottom) | (top > rule.high * bottom)

    return F.array_compact(F.array(*[F.when(broken(r), F.lit(r.name)) for r in rules]))


def judge_quality(df: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the measures of ``text_measures``, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed``: under 20 words, or over 30 % of the words lie in repeated windows. A row is
    kept when neither that nor any rule speaks against it. Null and empty texts have no words
    and fail. Columns of the input with the name of a measure are replaced.
    """
    df = text_measures(df, text)
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    df = df.withColumns({"base_failed": base, "failed_rules": failed_rules(rules)})
    return df.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, to decide what enters a training corpus."""
    judged = judge_quality(documents(spark, data_dir).select("doc_id", "text"))
    return judged.drop("text")
