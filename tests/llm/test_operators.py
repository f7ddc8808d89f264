"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import io
import json
import math
import os
import random
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plinth.llm import archives, contamination, language, language_model, mixing, near_duplicates, quality
from plinth.llm import repeated_text, sharding, token_counts

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, component string"


def made_up_texts() -> list[str | None]:
    """Random words, copies with small changes, shared passages, and odd texts."""
    rng = random.Random(11)
    words = ["the", "of", "and", "to", "River", "stone", "über", "garden", "light", "été", "paper", "42", "cloud,", "winter"]
    base = [" ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(rng.randrange(30, 90))) for _ in range(12)]
    passage = base[0][:150]
    texts: list[str | None] = [None, "", " \n\t", "one", "one two", "ONE two", "a\x1cb c"] + base + base[:3]
    for t in base[3:8]:
        changed = t.split()
        changed[rng.randrange(len(changed))] = "changed"
        texts += [" ".join(changed), t + " " + passage, t.upper()]
    return texts + ["same words again " * 40, "long " + " ".join(map(str, range(5000)))]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, [None, "a", "b"][i % 3], 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_measures(docs, texts, nothing):
    got = by_id(quality.judge_quality(docs))
    for i, t in enumerate(texts):
        words = (t or "").replace("\x1c", "_").split()
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(words), len(repeated))
        assert got[i]["word_chars"] == sum(map(len, words))
    assert quality.judge_quality(nothing).count() == 0


def test_contamination_in_one_and_many_blocks(spark, docs, texts):
    items = [(1, texts[8]), (2, "one two"), (10, None), (11, "?!"), (12, " ".join(texts[9].split()[:20]))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    windows = {}
    for item, text in items:
        w = contamination.spaced_words(text).split()
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(item))
    for block_bytes in (1 << 20, 2000):
        got = by_id(contamination.find_contamination(docs, benchmark, block_bytes=block_bytes))
        for i, t in enumerate(texts):
            w, hit, found = contamination.spaced_words(t).split(), set(), set()
            for window, ids in windows.items():
                for k in range(len(w) - len(window) + 1):
                    if tuple(w[k : k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        found |= ids
            assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(w), len(hit), sorted(found))


def test_token_counts_match_the_library(docs, texts, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = by_id(token_counts.count_tokens(docs, path))
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    assert all(got[i]["n_tokens"] == count(t or "") for i, t in enumerate(texts))
    with open(path, encoding="utf-8") as f:
        counter = token_counts.TextCounter(json.load(f))
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 7)
    odd = ["ΑΣ İstanbul", "<|endoftext|> x<|startoftext|>y", "don't we'll 123", "日本語 😀😀", "\x85a\xa0b\x1d c"]
    assert [counter.count(t) for t in odd + texts[7:12]] == [count(t) for t in odd + texts[7:12]]


def test_near_duplicate_groups(docs, texts, nothing):
    def shingles(t):
        w = (t or "").encode().lower().split()
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets, component = [shingles(t) for t in texts], list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    got = by_id(near_duplicates.near_duplicate_groups(docs))
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(texts))] == [
        (len(s), c) for s, c in zip(sets, component)
    ]
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_large_groups_of_near_duplicates_are_cut_into_blocks(spark, monkeypatch):
    """Chains of near copies with a common passage, where no block alone holds a whole chain."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 6)
    monkeypatch.setattr(near_duplicates, "BLOCK_KEYS", 5)
    rng = random.Random(5)
    made = []
    for chain in range(3):
        words = [f"w{rng.randrange(10**6)}" for _ in range(70)]
        for step in range(25):
            words[2 * step % 70] = f"c{chain}s{step}"
            made.append(" ".join(words + ["and", "the", "same", "ending", "in", "all", "of", "them"] * 2))
    rng.shuffle(made)
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string").repartition(4)
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, made)]
    similar = [[b for b, y in enumerate(sets) if 100 * len(x & y) >= 80 * len(x | y)] for x in sets]
    before, smallest = None, list(range(len(made)))
    while smallest != before:
        before, smallest = smallest, [min(smallest[b] for b in near) for near in similar]
    got = by_id(near_duplicates.near_duplicate_groups(docs))
    assert {i: r["component_id"] for i, r in got.items()} == dict(enumerate(smallest))


def test_near_duplicates_with_repeated_ids(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (2, b), (3, a), (3, b + " more"), (3, ""), (4, c), (4, c), (None, c), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = Counter(tuple(r) for r in near_duplicates.near_duplicate_groups(docs).collect())
    assert got == Counter(
        [(1, 36, 1), (2, 36, 1), (3, 36, 1), (3, 37, 1), (3, 0, 3), (4, 36, 4), (4, 36, 4), (None, 36, None), (5, 0, 5)]
    )


def test_repeated_passages(docs, texts, nothing):
    got, seen = by_id(repeated_text.remove_repeated_text(docs)), set()
    for i, t in enumerate(texts):
        data = (t or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        covered = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        assert bytes(got[i]["kept"]) == bytes(b for k, b in enumerate(data) if k not in covered)
        assert got[i]["n_spans"] == sum(k - 1 not in covered for k in covered)
    assert repeated_text.remove_repeated_text(nothing).count() == 0


def test_language_model_scores(docs, texts, nothing):
    training = docs.filter("doc_id % 3 != 0")
    counts = Counter(w for i, t in enumerate(texts) if i % 3 for w in language_model.tokens(t))
    total = sum(counts.values())
    for r in language_model.score_texts(docs.select("doc_id", "text"), training).collect():
        words = language_model.tokens(texts[r["doc_id"]])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert r["base_score"] == pytest.approx(base)
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in counts for w in words))
        assert r["score"] < 0
    assert all(r["score"] == 0 for r in language_model.score_texts(docs.select("doc_id", "text"), nothing).collect())


def test_language_model_keeps_rare_sequences(spark):
    """Pairs and triples seen twice count in a corpus of any size, here beside 200,000 other words."""
    filler = [(" ".join(f"w{(i * 37 + k * k) % 5000}" for k in range(1000)),) for i in range(200)]
    training = spark.createDataFrame([("amber lantern harbour",)] * 2 + filler, "text string")
    texts = spark.createDataFrame([("amber lantern harbour",), ("harbour lantern amber",)], "text string")
    rows = texts.withColumn("same_order", F.col("text").startswith("amber"))
    got = {r["same_order"]: r for r in language_model.score_texts(rows, training).collect()}
    total, distinct, k = 200 * 1001 + 2 * 4, 5000 + 4, language_model.BACKOFF
    alone = 2.5 / (total + 0.5 * (distinct + 1))
    second = (2 + k * alone) / (2 + k)
    end = (2 + k * (2 + k * (202.5 / 2.5 * alone)) / (2 + k)) / (2 + k)
    assert got[True]["score"] == pytest.approx(math.log10(alone * second * (2 + k * second) / (2 + k) * end))
    assert got[True]["base_score"] == pytest.approx(got[False]["base_score"])
    assert got[True]["score"] > got[False]["score"] + 3


def test_languages(spark):
    samples = {"en": "the old house stood near the river and the wind was cold", "de": "das alte Haus stand am Fluss und der Wind war sehr kalt"}
    rows = [(f"{t} {i}", k) for k, t in samples.items() for i in range(30)]
    learnt = language.train_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([("the wind near the house",), ("der Wind am Haus",), (None,), ("12 !",), ("² ½ Ⅷ",)], "text string")
    got = {r["text"]: r["lang_pred"] for r in language.predict_language(asked, learnt).collect()}
    assert got == {"the wind near the house": "en", "der Wind am Haus": "de", None: "und", "12 !": "und", "² ½ Ⅷ": "und"}


def test_excerpts_come_from_anywhere_in_a_text(spark):
    long = " ".join(f"word{i}" for i in range(5000))
    rows = [(f"{long} {i}", "en") for i in range(30)]
    drawn = language.training_excerpts(spark.createDataFrame(rows, "text string, lang string")).collect()
    places = {long.find(r["excerpt"][:50]) * 4 // len(long) for r in drawn}
    assert len(drawn) == 30 and len(places) == 4
    assert all(len(r["excerpt"]) == language.EXCERPT_CHARS for r in drawn)


def test_every_language_is_drawn_from_once_per_text(spark):
    rows = [(f"text {'abcdefghij'[i % 10]} in {k}", k) for k in ("da", "fi", "it", "nl", "pl") for i in range(1000)]
    rows += [(f"words {i} of many", "en") for i in range(300)]
    drawn = language.training_excerpts(spark.createDataFrame(rows, "text string, lang string")).collect()
    assert len({(r["lang"], r["excerpt"]) for r in drawn}) == len(drawn)
    assert Counter(r["lang"] for r in drawn) == {"da": 10, "fi": 10, "it": 10, "nl": 10, "pl": 10, "en": language.SAMPLE_TEXTS}


def test_mix_reaches_targets(spark, docs, nothing):
    rows = [(i, "w " * (i % 17), None, [None, "a", "b", "c"][min(i % 7, 3)], 0, "", "") for i in range(4000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA))
    for r in mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("t")).collect():
        assert abs(r["taken"] - r["t"]) <= 17
    assert mixing.mix_sources(docs).filter("copies > 3 OR copies IS NULL").count() == 0
    assert mixing.mix_sources(nothing).count() == 0


def test_shards_are_even_and_gapless(spark, nothing):
    rows = [(i, "same" if i % 3 else "t" * (i % 50), None, "hot" if i % 4 else "b", 0, "", "") for i in range(5000)]
    got = sharding.kd_shards(spark.createDataFrame(rows, SCHEMA), shards=7).collect()
    shards = Counter()
    for r in got:
        shards[r["shard"]] += r["size"]
    assert sorted(shards) == list(range(7)) and max(shards.values()) - min(shards.values()) < 0.02 * sum(shards.values())
    for s in shards:
        slots = sorted(r["slot"] for r in got if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert sharding.kd_shards(nothing, target_bytes=10).count() == 0


def test_shards_tell_sources_with_a_common_start_apart(spark):
    rows = [(i, f"text {i:04}", None, ["common_crawl", "common_voice"][i % 2], 0, "", "") for i in range(2000)]
    got = sharding.kd_shards(spark.createDataFrame(rows, SCHEMA), shards=2).collect()
    assert len({(r["doc_id"] % 2, r["shard"]) for r in got}) == 2


def test_archive_round_trip(spark, tmp_path):
    pages = [(3, "http://a/é", b"x" * 1200, "r1"), (7, "http://a/b%20c%2Fd", b"x" * 1200, "r2"), (7, "u", b"x" * 1200, "r3"), (None, "u", b"", "r4")]
    marked = archives.mark_revisits(spark.createDataFrame(pages, "page_id bigint, uri string, payload binary, row string"))
    back = archives.read_archives(archives.write_archives(marked, str(tmp_path))).collect()
    assert sorted(r["record_type"] for r in back) == ["response", "response", "revisit", "revisit"]
    assert {r["refers_to"] for r in back if r["record_type"] == "revisit"} == {"urn:record:7:r3"}
    assert sorted(r["uri"] for r in back) == ["http://a/%C3%A9", "http://a/b%20c%2Fd", "u", "u"]
    assert sorted(r["payload_bytes"] for r in back) == [0, 1200, 1200, 1200]
    assert {hashlib.sha1(r["payload"]).hexdigest() == r["payload_digest"] for r in back if r["payload"] is not None} == {True}


def test_archives_hold_the_rows_after_a_full_package(spark, tmp_path):
    n = archives.PACKAGE_RECORDS + 5
    record, digest = F.concat(F.lit("urn:record:"), "id").alias("record"), F.sha1(F.lit(b"")).alias("digest")
    rows = spark.range(0, n, 1, 1).select(record, F.lit("u").alias("uri"), F.lit(b"").alias("payload"), digest, F.lit(None).cast("string").alias("refers_to"))
    written = archives.write_archives(rows, str(tmp_path))
    assert sorted(r["records"] for r in written.collect()) == [5, archives.PACKAGE_RECORDS]
    assert archives.read_archives(written, with_payload=False).select("record").distinct().count() == n


def test_directory_with_64_bit_fields(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("first", "a" * 40)
        package.writestr("second", "b" * 50)
    found = archives.read_directory(file, len(file.getvalue()))
    assert {k: file.getvalue()[a : a + n] for k, (a, n) in found.items()} == {"first": b"a" * 40, "second": b"b" * 50}


@pytest.mark.parametrize("limit", [10, 0])
def test_texts_stay_in_place_when_few_copies_are_left_out(spark, monkeypatch, limit):
    monkeypatch.setattr(near_duplicates, "BROADCAST_ROW_LIMIT", limit)
    texts = spark.createDataFrame([(1, b"x", "x"), (2, b"x", "x"), (2, b"y", "y"), (None, b"x", "x")], "id bigint, content binary, text string")
    copies = spark.createDataFrame([(2, b"x", 1)] * 2, "id bigint, content binary, first bigint")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = near_duplicates._without(texts, copies)
        assert sorted(map(tuple, left.select("id", "text").collect()), key=repr) == [(1, "x"), (2, "y"), (None, "x")]
        plan = left._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ("BroadcastHashJoin" in plan) == (limit > 0)
