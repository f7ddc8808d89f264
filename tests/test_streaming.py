"""Streaming jobs over small landed files made up for the test."""

from __future__ import annotations

import datetime

import pytest

from plinth.streaming import jobs

SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp_ntz"


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_distinct_lines_know_what_earlier_batches_wrote(spark, tmp_path, monkeypatch, broadcast_rows):
    monkeypatch.setattr(jobs, "BROADCAST_ROW_LIMIT", broadcast_rows)
    files = {"a": ["x", "y", "x", None], "b": ["y\r", "z", None], "c": ["z", "x", "", "w"], "d": ["w", "v\r\r"]}
    for day, (name, lines) in enumerate(files.items(), 1):
        rows = [(name, i, line, datetime.datetime(2021, 1, day)) for i, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/landing/{day}")
        stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/landing")
        jobs.start_distinct_lines(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()

    got = [tuple(r) for r in jobs.read_distinct_lines(spark, f"{tmp_path}/out").collect()]
    expected = [("x", "a", 1), ("y", "a", 2), (None, "a", 4), ("z", "b", 2), ("", "c", 3), ("w", "c", 4), ("v\r", "d", 2)]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    # A small batch costs little: one file of lines, and no state for each shuffle partition.
    assert [len(list(epoch.glob("*.parquet"))) for epoch in (tmp_path / "out" / "lines").glob("epoch=*")] == [1] * 4
    assert not list((tmp_path / "checkpoint").glob("state/*"))
