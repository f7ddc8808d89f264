"""Ranked search against scoring every document, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from plinth.llm.ranked_search import search

DOCS = "doc_id bigint, text string, score string, rank string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(UPPER))


def brute_force(docs: list[tuple], queries: list[tuple]) -> set[tuple]:
    bags = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    asked: dict = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    found = set()
    for item, wanted in asked.items():
        scores = []
        for doc, bag in bags:
            m = 10 + 90 * bag.total() * n_docs // n_terms
            score = 0
            for t in wanted & bag.keys():
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += w * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc is not None, doc or 0))
        found |= {(item, i, d if known else None, -s) for i, (s, known, d) in enumerate(sorted(scores)[:10], 1)}
    return found


def made_up_texts() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Über", "été", "A1", "the"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: rng.choice([" ", ", ", "_"]).join(rng.choices(words, weights, k=n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(300)]
    docs += [(1000 + i, "w5 w6 w7 the same") for i in range(40)] + [(None, "w5 w6"), (3, None), (4, ""), (5, "?!"), (6, "w1 " * 400_000)]
    queries = [(i, text(rng.randrange(1, 12))) for i in range(20)]
    return docs, queries + [(20, None), (21, "unheard"), (22, "w5 w6"), (22, "w7"), (None, "W5 the"), (23, "w0")]


@pytest.mark.parametrize("limits", [{}, {"BLOCK_DOCUMENTS": 25, "BUNDLE": 4, "TERMS_AT_ONCE": 12, "_PART_BYTES": 30}])
def test_best_documents_equal_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(f"plinth.llm.ranked_search.{name}", value)
    docs, queries = made_up_texts()
    table = spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS).repartition(3).cache()
    asked = spark.createDataFrame([(*q, "x") for q in queries], "item_id bigint, text string, score string")
    got = [tuple(r) for r in search(table, asked).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(docs, queries)


def test_nothing_to_search_or_to_ask(spark):
    docs = spark.createDataFrame([(1, "a b", "x", "y")], DOCS)
    asked = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search(docs.limit(0), asked).collect() == []
    assert search(docs, asked.limit(0)).collect() == []
