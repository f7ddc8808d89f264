"""Readers and writers: CSV lines into columns, headed CSV and key/value report round trips,
header dropping and unions, on values the tests build."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F
from plinth.session import checkpoint_root
from plinth.sources import csv as csv_io
from plinth.sources import text as text_io


def fresh(spark, name):
    return f"{checkpoint_root(spark)}/plinth-tests/{name}-{uuid.uuid4().hex}"


def test_parse_csv_lines_keeps_quoted_commas(spark):
    df = spark.createDataFrame([('a,"b,c",1',), ('x,"y ""z""",2',)], "line string")
    got = csv_io.parse_csv_lines(df, "line", "p string, q string, n int").collect()
    assert [tuple(r) for r in got] == [("a", "b,c", 1), ("x", 'y "z"', 2)]


def test_headed_csv_round_trip_keeps_awkward_text(spark):
    # Made-up addresses exercising quoting, padding, tabs and non-Latin text.
    rows = [("Sector 1, City", 1.5), (' "quoted" ', 2.25), ("\ttab", 1e-7), ("नगर,Urnahraganj", None), (None, 3.0)]
    df = spark.createDataFrame(rows, "address string, value double")
    path = fresh(spark, "csv")
    csv_io.sink_csv(df, path, header_names=["ADDRESS", "TARGET(PRICE)"])
    back = csv_io.read_csv_typed(spark, path, df.toDF("ADDRESS", "TARGET(PRICE)").schema).toDF("address", "value")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_key_value_report_round_trip(spark):
    df = spark.createDataFrame([("rec\twith tab", 2), ("plain", 13)], "record string, n long")
    path = fresh(spark, "kv")
    text_io.sink_key_value_text(df, "record", "n", path)
    back = text_io.scan_keyed_counts(spark, path).select("record", "n", "valid").collect()
    assert sorted(map(tuple, back)) == [("plain", 13, True), ("rec\twith tab", 2, True)]


def test_parse_csv_lines_accepts_struct_schema(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("p", T.StringType()), T.StructField("n", T.IntegerType())])
    df = spark.createDataFrame([('"a,b",7',)], "line string")
    assert [tuple(r) for r in csv_io.parse_csv_lines(df, "line", schema).collect()] == [("a,b", 7)]


def test_csv_by_segment_writes_one_folder_per_value_without_the_column(spark):
    rows = [("Dealer", 1, 2.5), ("Owner", 0, 1.0), ("Dealer", 1, 3.5), ("Builder", 0, 9.0)]
    df = spark.createDataFrame(rows, "posted_by string, flag int, price double")
    path = fresh(spark, "segments")
    csv_io.sink_csv_by_segment(df, "posted_by", path)
    folders = sorted(f for f in os.listdir(path) if f.startswith("posted_by="))
    assert folders == ["posted_by=Builder", "posted_by=Dealer", "posted_by=Owner"]
    dealer = spark.read.option("header", "true").option("inferSchema", "true").csv(f"{path}/posted_by=Dealer")
    assert dealer.columns == ["flag", "price"]
    assert sorted(tuple(r) for r in dealer.collect()) == [(1, 2.5), (1, 3.5)]


def test_serialize_record_quotes_only_where_needed(spark):
    df = spark.createDataFrame([("a", "b,c", 'x "y"', " pad ")], "p string, q string, r string, s string")
    line = df.select(csv_io.serialize_record(["p", "q", "r", "s"]).alias("line")).first()["line"]
    assert line == 'a,"b,c","x ""y""", pad '


def test_inferred_csv_keeps_first_rows_and_drops_headers_anywhere(spark, tmp_path):
    from plinth.sources.csv import scan_csv_inferred

    # Made-up files: one without a header, one with a second header in the middle.
    (tmp_path / "a.csv").write_text('1,"x, y",2.5\n2,,3\n')
    (tmp_path / "b.csv").write_text("ID,NAME,PRICE\n3,z,\nID,NAME,PRICE\n4,z,1e3\n")
    df = scan_csv_inferred(spark, str(tmp_path), ["ID", "NAME", "PRICE"])
    assert df.dtypes == [("ID", "int"), ("NAME", "string"), ("PRICE", "double")]
    assert sorted(map(tuple, df.collect())) == [(1, "x, y", 2.5), (2, None, 3.0), (3, "z", None), (4, "z", 1000.0)]


def test_csv_round_trip_tells_empty_text_from_null(spark, tmp_path):
    from plinth.sources.csv import read_csv_typed, sink_csv

    df = spark.createDataFrame([("", 1), (None, None), (" a", 2)], "t string, n int")
    sink_csv(df, str(tmp_path / "out"))
    back = read_csv_typed(spark, str(tmp_path / "out"), df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_merge_keeps_newest_version_for_late_and_repeated_batches(spark, tmp_path):
    from plinth.plans.versions import upsert_latest

    rows = [(i, v, f"{i}-{v}") for i in range(40) for v in (1, 2)]
    new, old = ([r for r in rows if r[1] == v] for v in (2, 1))
    for batch in (new[:30], old, new, new):
        table = upsert_latest(str(tmp_path / "store"), spark.createDataFrame(batch, "listing_id long, updated_at int, t string"))
    assert sorted(map(tuple, table.collect())) == new


def test_csv_text_keeps_first_rows_and_all_spellings(spark, tmp_path):
    # Made-up files: one without a header, one with a second header in the middle.
    (tmp_path / "a.csv").write_text('1,"x, y",2.50\n2,,3\n')
    (tmp_path / "b.csv").write_text("ID,NAME,PRICE\n03,z,NA\nID,NAME,PRICE\n")
    df = csv_io.scan_csv_strings(spark, str(tmp_path), ["ID", "NAME", "PRICE"], ["id", "name", "price"])
    assert {t for _, t in df.dtypes} == {"string"} and df.columns == ["id", "name", "price"]
    assert sorted(map(tuple, df.collect())) == [("03", "z", "NA"), ("1", "x, y", "2.50"), ("2", None, "3")]


def test_exported_lines_read_back_as_the_records(spark, sf0001):
    from plinth.plans.raw_lines import exported_listing_lines
    from plinth.schemas import RAW_FIELDS
    from plinth.sources.tables import listing_records

    records = listing_records(spark, sf0001).select(*RAW_FIELDS)
    back = csv_io.parse_csv_lines(exported_listing_lines(spark, sf0001), "line", records.schema, keep=["n"])
    expected = records.groupBy(*RAW_FIELDS).count().fillna("", ["posted_by", "bhk_or_rk", "address"])
    got = back.fillna("", ["posted_by", "bhk_or_rk", "address"]).groupBy(*RAW_FIELDS).agg({"n": "sum"})
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_inventory_counts_the_lines_of_each_file(spark, tmp_path):
    from plinth.plans.raw_lines import text_file_inventory
    from plinth.schemas import RAW_HEADER

    (tmp_path / "a.csv").write_text(f"{RAW_HEADER}\r\nlong line\n\n")
    (tmp_path / "b.csv").write_text("x\n")
    got = text_file_inventory(text_io.scan_text_lines(spark, str(tmp_path))).orderBy("file_name").collect()
    assert [tuple(r)[1:] for r in got] == [(3, 1, 1, len(RAW_HEADER)), (1, 0, 0, 1)]
