"""CSV field splitting, blank tests, report-line parsing and validation on odd lines the tests
build, against a brute-force character scanner."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from plinth.functions.text import is_blank, split_at_last_tab, split_csv_fields, strip_final_cr, unquote_field
from plinth.plans import raw_lines
from plinth.schemas import RAW_HEADER


def brute_split(line: str) -> list[str]:
    """Split at commas with an even number of double quotes after them."""
    out, start = [], 0
    for i, ch in enumerate(line):
        if ch == "," and line[i + 1 :].count('"') % 2 == 0:
            out.append(line[start:i])
            start = i + 1
    out.append(line[start:])
    return out


# Made-up listing lines for the test, including malformed ones.
ODD_LINES = [
    'Owner,0,0,2,BHK,1076.39104,1,1,"Sector 1,City 1",12.5,77.5,94.94',
    'Dealer,1,1,3,BHK,2152.78208,0,1,"Sector 2,City 1",19.00,72.8,189.88\r',
    "Builder,1,1,1,BHK,538.19552,0,0,,28.6,77.2,47.47",
    'Owner,0,1,1,BHK,538.19552,1,1,"",22.5,88.3,9494',
    'Owner,0,0,2,BHK,900,1,1,"Tower ""A"", Block 2,City",1,2,NA',
    "Dealer,0,0,2,BHK,900,1,1,Sector 3,City 2,1,2,3",
    "",
    "   ",
    ",,,",
    "Owner,0,0,2,BHK,1.05E3,1,1,\"\t\",1,2,3",
    RAW_HEADER,
    'owner,2,0,x,RK,-1e-2,1,,"a,b",0.0,0.0,.5',
]


@pytest.fixture(scope="module")
def odd(spark):
    from datetime import datetime

    rows = [("made/up.csv", i + 1, line, datetime(2021, 1, 1)) for i, line in enumerate(ODD_LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, received_at timestamp_ntz")


def test_split_matches_brute_force(odd):
    got = odd.select("line_no", split_csv_fields(strip_final_cr("line")).alias("f")).orderBy("line_no").collect()
    for r in got:
        text = ODD_LINES[r["line_no"] - 1]
        text = text[:-1] if text.endswith("\r") else text
        assert list(r["f"]) == brute_split(text)


def test_split_of_very_many_quoted_parts(spark):
    parts = '""' * 50_000
    df = spark.createDataFrame([(f"a,{parts},b",)], "line string")
    assert list(df.select(split_csv_fields("line").alias("f")).first()["f"]) == ["a", parts, "b"]


def test_unquote_and_blank(spark):
    df = spark.createDataFrame([('"a ""b"""',), ('""',), ('"',), ("\t ",), ("x",)], "f string")
    got = df.select(unquote_field("f").alias("u"), is_blank("f").alias("b")).collect()
    assert [r["u"] for r in got] == ['a "b"', "", '"', "\t ", "x"]
    assert [r["b"] for r in got] == [False, False, False, True, False]


def test_report_lines_split_at_last_tab(spark):
    df = spark.createDataFrame([("a\tb\t3",), ("no tab",), ("x\t",)], "line string")
    rec, cnt = split_at_last_tab("line")
    got = df.select(rec.alias("r"), cnt.alias("c")).collect()
    assert [(r["r"], r["c"]) for r in got] == [("a\tb", "3"), (None, None), ("x", "")]


def test_validation_reasons(odd):
    got = {r["line_no"]: r["reason"] for r in raw_lines.validate_lines(odd).collect()}
    assert got[1] is None and got[2] is None and got[3] is None and got[4] is None
    assert got[5] == "number"
    assert got[6] == "field_count"
    assert got[9] == "field_count"
    assert got[12] == "flag"
    assert 7 not in got and 11 not in got  # empty line and header are skipped


def test_validation_is_small_enough_to_be_compiled(odd, capsys):
    # The JVM only interprets methods of more than 8000 bytes, which takes several times longer.
    raw_lines.validate_lines(odd).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_empty_cells_of_odd_lines(odd):
    cells = raw_lines.find_empty_cells(raw_lines.with_text(odd), "text", ["line_no"]).collect()
    got = sorted((r["line_no"], r["column_index"]) for r in cells)
    expected = sorted(
        (i + 1, j)
        for i, line in enumerate(ODD_LINES)
        for j, f in enumerate(brute_split(line[:-1] if line.endswith("\r") else line))
        if f.strip("".join(chr(c) for c in range(33))) == ""
    )
    assert got == expected


def test_records_use_first_twelve_fields(odd):
    got = {r["line_no"]: r["record"] for r in raw_lines.raw_records(odd).collect()}
    assert got[6] == "Dealer,0,0,2,BHK,900,1,1,Sector 3,City 2,1,2"
    assert got[7] is None and got[9] is None


def test_prepared_lines_from_hand_written_files(spark, tmp_path):
    from plinth.plans.raw_lines import prepare_lines
    from plinth.schemas import RAW_HEADER

    # Made-up lines: a header with blanks, nulls written three ways, and two lines that do not fit.
    texts = [
        RAW_HEADER.replace(",", " ,\t"),
        'Owner,0,1,2,BHK,10.764,1,0,"Hill, Town",12.5,77,94.94\r',
        "",
        "NA,NaN,,,RK,,1,2,,,,NA",
        "Owner,0,1,2.5,BHK,100,1,0,x,1,2,3",
        "Owner,0,1,2,BHK,100,1,0,x,1,2",
    ]
    lines = spark.createDataFrame([("a.csv", i, t) for i, t in enumerate(texts, 1)], "file_name string, line_no long, line string")
    prepared, rejected = prepare_lines(lines, str(tmp_path / "out"))
    got = sorted(tuple(r)[1:] for r in prepared.collect())
    assert got[0][:-1] == (2, "Owner", False, True, 2, True, False, "Hill, Town", 12.5, 77.0, 1.0)
    assert abs(got[0][-1] - 100_000) < 1e-6
    assert got[1] == (4, None, None, None, None, True, True, None, None, None, None, None)
    assert sorted(r.line_no for r in rejected.collect()) == [5, 6]


def test_records_equal_split_lines(spark):
    """Paired and unpaired quotes, line breaks and empty fields, made up at random for the test."""
    rng = random.Random(3)
    lines = ["".join(rng.choice(',,,,,,"a\n é') for _ in range(rng.randrange(60))) for _ in range(3000)] + ODD_LINES
    df = spark.createDataFrame([(line,) for line in lines], "line string").select("line", raw_lines.record_of(F.col("line")).alias("record"))
    for line, record in df.collect():
        fields = brute_split(line)
        assert record == (",".join(fields[:12]) if len(fields) >= 12 else None)
