"""Token counts from a byte-pair vocabulary compiled to a counting transducer.

The transducer reads a word symbol by symbol; each transition tells by how much the number of
tokens changes. Its states are found from the merge rules as they are first needed and kept. A
text is read in chunks: a chunk maps to the open word at either end and the tokens of the words
between, and such maps join in any grouping.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import reduce

import regex
from pyspark.sql import DataFrame, SparkSession

from plinth.llm.text import add_text_results, documents

END = "</w>"
CHUNK_CHARS = 1 << 20
MAX_STATES = 400_000
MAX_WORDS = 400_000
#: Separators that Python treats as white space and Unicode does not.
_ODD_SPACE = re.compile(r"[\x1c-\x1f]")
_WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that print as themselves stay; the others take the code points from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class CountingTransducer:
    """Number of byte-pair tokens of a word, one transition per symbol.

    The last token of a prefix is the only vocabulary entry that ends there and forms a stable
    pair with the last token before it. A state therefore holds, for the part of the prefix that
    may still grow into a longer token, the last token at each position and how many tokens
    there are less than at the end.
    """

    def __init__(self, merges: list[tuple[str, str]], single: set[str]) -> None:
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        made = {a + b for a, b in merges}
        self.tokens = {t for t in made | single if self._split(t) == (t,)}
        self.heads = {t[:i] for t in self.tokens for i in range(1, len(t.removesuffix(END)))}
        self.stable: dict[tuple[str, str], bool] = {}
        self._clear()

    def _clear(self) -> None:
        self.states = [("", ((None, 0),))]
        self.numbers = {self.states[0]: 0}
        self.steps: list[dict[str, tuple[int, int]]] = [{}]
        self.ends: list[dict[str, int]] = [{}]

    def _split(self, word: str) -> tuple[str, ...]:
        """Apply the merge rules to a short string, lowest rank first."""
        body = word.removesuffix(END)
        parts = list(body)
        if body != word:
            parts[-1] += END
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts)

    def _fits(self, before: str | None, token: str) -> bool:
        if before is None:
            return True
        known = self.stable.get((before, token))
        if known is None:
            known = self.stable[before, token] = self._split(before + token) == (before, token)
        return known

    def _last(self, state: int, symbol: str, suffix: str = "") -> tuple[str, int]:
        """The last token after one more symbol, and the change in the number of tokens."""
        tail, positions = self.states[state]
        grown = tail + symbol
        for k in range(len(tail) + 1):
            token, (before, less) = grown[k:] + suffix, positions[k]
            if token in self.tokens and self._fits(before, token):
                return token, less + 1
        return symbol + suffix, 1

    def step(self, state: int, symbol: str) -> tuple[int, int]:
        """Follow or build the transition for a symbol inside a word."""
        last, change = self._last(state, symbol)
        tail, positions = self.states[state]
        tail += symbol
        positions = (*((token, less - change) for token, less in positions), (last, 0))
        cut = next(k for k in range(len(tail) + 1) if k == len(tail) or tail[k:] in self.heads)
        target = (tail[cut:], positions[cut:])
        number = self.numbers.get(target)
        if number is None:
            number = self.numbers[target] = len(self.states)
            self.states.append(target)
            self.steps.append({})
            self.ends.append({})
        self.steps[state][symbol] = number, change
        return number, change

    def count(self, word: str) -> int:
        """Tokens of a non-empty word given as byte characters."""
        if len(self.states) > MAX_STATES:
            self._clear()
            self.stable.clear()
        state, total, steps = 0, 0, self.steps
        for symbol in word[:-1]:
            state, change = steps[state].get(symbol) or self.step(state, symbol)
            total += change
        end = self.ends[state].get(word[-1])
        if end is None:
            end = self.ends[state][word[-1]] = self._last(state, word[-1], END)[1]
        return total + end


class TextCounter(dict):
    """Tokens of whole texts; as a dict, it keeps the counts of words between white space."""

    def __init__(self, definition: dict) -> None:
        super().__init__()
        model = definition["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        symbols = byte_characters()
        self.transducer = CountingTransducer(merges, {s + e for s in symbols for e in ("", END)})
        self.bytes = {i: s for i, s in enumerate(symbols)}
        split = next(p for p in definition["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        special = [re.escape(t["content"]) for t in definition["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None

    def __missing__(self, word: str) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
        parts, n = [word], 0
        if self.special and (found := len(self.special.findall(word))):
            parts, n = self.special.split(word), found
        for part in parts:
            # Each capital sigma is lower-cased by itself, not as the last letter of a word.
            plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
            for piece in self.pattern.findall(plain.lower()):
                n += self.transducer.count(piece.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.bytes))
        self[word] = n
        return n

    def chunk(self, text: str) -> tuple[str, int | None, str]:
        """Map of a chunk: its first open word, the tokens of whole words, its last open word.

        The count is None where the chunk has no white space: then it is one open word.
        """
        words = _WHITE_SPACE.split(text)
        if len(words) == 1:
            return text, None, ""
        return words[0], sum(self[w] for w in words[1:-1] if w), words[-1]

    def join(self, a: tuple, b: tuple) -> tuple:
        """The map of two neighbouring chunks; the grouping does not matter."""
        if a[1] is None:
            return (a[0] + b[0], *b[1:])
        if b[1] is None:
            return (*a[:2], a[2] + b[0])
        middle = a[2] + b[0]
        return a[0], a[1] + b[1] + (self[middle] if middle else 0), b[2]

    def count(self, text: str) -> int:
        if len(text) <= CHUNK_CHARS and not _ODD_SPACE.search(text):
            return sum(map(self.__getitem__, text.split()))
        chunks = (self.chunk(text[i : i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS))
        first, inner, last = reduce(self.join, chunks)
        return (inner or 0) + sum(self[w] for w in (first, last) if w)


def count_tokens(df: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` of every whole text; null and empty texts have none.

    ``tokenizer`` is the path of a byte-pair vocabulary in JSON with an end-of-word suffix. No
    begin or end tokens are counted; the strings of special tokens inside a text count as one.
    The vocabulary has a fixed size and is broadcast.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = json.load(f)
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def make() -> Callable[[str | None], tuple]:
        counter = TextCounter(shared.value)
        return lambda t: (len(t.encode("utf-8", "surrogatepass")), counter.count(t)) if t else (0, 0)

    return add_text_results(df, text, "n_bytes bigint, n_tokens bigint", make)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 2048
) -> DataFrame:
    """Tokens of every document and whether they exceed a context window of ``limit`` tokens.

    The vocabulary defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(documents(spark, data_dir).select("doc_id", "text"), path)
    return counted.selectExpr("doc_id", "n_bytes", "n_tokens", f"n_tokens > {int(limit)} AS over_limit")
