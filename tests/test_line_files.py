"""Cleaned text against a plain reading of the raw files, and what the file jobs write."""

from __future__ import annotations

import csv
import os
import re

import pytest

from conftest import DATA_ROOT
from plinth.plans import line_files
from plinth.schemas import CLEANED_HEADER, RAW_HEADER

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


@pytest.mark.parametrize(
    "value,text",
    [(0.0, "0.0"), (-0.0, "0.0"), (5.0, "5.0"), (0.001, "0.001"), (0.00099, "9.9E-4"), (9999999.5, "9999999.5"), (1e7, "1.0E7"),
     (10530861.596797977, "1.0530861596797977E7"), (-2e23, "-2.0E23"), (2e-3, "0.002"), (123.5333047737001, "123.5333047737001")],
)
def test_numbers_print_with_the_fewest_digits(value, text):
    assert line_files.number_text(value) == text


@pytest.fixture
def folders(monkeypatch):
    made = []
    make = line_files.new_output_dir
    monkeypatch.setattr(line_files, "new_output_dir", lambda s, job: made.append(make(s, job)) or made[-1])
    return made


def split(text: str) -> list[str]:
    """Fields of a line at commas outside quotes, with their quotes."""
    fields, quoted = [""], False
    for c in text:
        quoted ^= c == '"'
        if c == "," and not quoted:
            fields.append("")
        else:
            fields[-1] += c
    return fields


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaned_text_equals_a_plain_conversion(spark, folders, scale):
    folder = os.path.join(DATA_ROOT, scale)
    texts = {r.line.removesuffix("\r") for r in spark.read.parquet(f"{folder}/listing_lines.parquet").select("line").collect()}
    expected, rejected = [CLEANED_HEADER], set()
    for text in sorted(texts - {"", RAW_HEADER}, key=str.encode):
        f = split(text)
        if len(f) == 12 and NUMBER.fullmatch(f[5]) and NUMBER.fullmatch(f[11]):
            area, price = float(f[5]) / 10.7639104, (float(f[11]) / 94.94) * 100000
            assert float(line_files.number_text(price)) == price
            expected.append(",".join([*f[:4], line_files.number_text(area), *f[6:11], line_files.number_text(price)]))
        else:
            rejected.add(text)
    got = line_files.cleaned_listing_text(spark, folder).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(expected) + 1))
    assert [r.line for r in got] == expected
    written = spark.sparkContext.wholeTextFiles(f"{folders[0]}/text").sortByKey().values().collect()
    assert "".join(written).removesuffix("\n").split("\n") == expected
    assert {r.line for r in spark.read.parquet(f"{folders[0]}/quarantine").collect()} == rejected


def test_merged_listings_are_written_without_their_counts(spark, sf0001, folders):
    merged = line_files.merged_cleaned_listings(spark, sf0001)
    lines = [t for text in spark.sparkContext.wholeTextFiles(f"{folders[0]}/csv").values().collect() for t in csv.reader(text.splitlines())]
    assert lines[0] == CLEANED_HEADER.split(",")
    assert sum(r != lines[0] for r in lines) == merged.count()
    inputs = {r["input"] for r in spark.read.parquet(f"{folders[0]}/quarantine").select("input").distinct().collect()}
    assert inputs <= {"raw", "cleaned"} and "raw" in inputs
