"""Property tests: the CSV split against a brute-force scanner on generated lines, and the
duplicate laws (surplus equals rows minus distinct rows, deduplication is idempotent, and
nothing changes under repartitioning)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from plinth.functions.text import split_csv_fields
from plinth.operators.quality import distinct_rows, duplicate_groups, duplicate_surplus

line_text = st.text(alphabet=['a', 'b', ',', '"', ' ', '\t', 'न'], max_size=30)


def brute_split(line: str) -> list[str]:
    out, start = [], 0
    for i, ch in enumerate(line):
        if ch == "," and line[i + 1 :].count('"') % 2 == 0:
            out.append(line[start:i])
            start = i + 1
    out.append(line[start:])
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(line_text, min_size=1, max_size=60))
def test_split_equals_brute_force(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i long, line string")
    got = {r["i"]: list(r["f"]) for r in df.select("i", split_csv_fields("line").alias("f")).collect()}
    assert all(got[i] == brute_split(line) for i, line in enumerate(lines))


rows = st.lists(
    st.tuples(st.sampled_from(["x", "y", None]), st.integers(0, 3), st.sampled_from([0.5, float("nan"), None])),
    min_size=0,
    max_size=40,
)


@settings(max_examples=10, deadline=None)
@given(rows, st.integers(1, 7))
def test_duplicate_laws(spark, data, parts):
    df = spark.createDataFrame(data, "a string, b int, c double").repartition(parts)
    surplus = duplicate_surplus(duplicate_groups(df)).first()["n"]
    distinct = distinct_rows(df)
    assert surplus == df.count() - distinct.count()
    assert distinct_rows(distinct).count() == distinct.count()
    again = duplicate_surplus(duplicate_groups(df.repartition(parts + 2))).first()["n"]
    assert again == surplus


values = st.lists(
    st.tuples(st.sampled_from(["g1", "g2", None]), st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6))),
    min_size=1,
    max_size=120,
)


@settings(max_examples=6, deadline=None)
@given(values, st.sampled_from([3, 10, 1000]))
def test_exact_quantiles_match_numpy_on_any_path(spark, data, bracket):
    import math

    import numpy as np

    from plinth.operators.quantiles import exact_quantiles

    df = spark.createDataFrame(data, "g string, x double").repartition(3)
    probs = [0.0, 0.1, 0.5, 0.75, 1.0]
    names = ["a", "b", "c", "d", "e"]
    got = exact_quantiles(df, "x", probs, names, ["g"], count_name="n", max_bracket=bracket).collect()
    assert len(got) == len({g for g, _ in data})
    for r in got:
        xs = np.array([x for g, x in data if g == r["g"] and x is not None])
        assert r["n"] == len(xs)
        for p, nm in zip(probs, names):
            if len(xs) == 0:
                assert r[nm] is None
            else:
                expected = float(np.percentile(xs, p * 100))
                assert math.isclose(r[nm], expected, rel_tol=1e-9, abs_tol=1e-6)
