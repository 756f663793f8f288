"""Keyed tables, record files and parsing at their edges. All rows are made up for these tests."""

import time

import pytest

from linkrank.operators.revisions import parse_revisions
from linkrank.plans.text import word_count_of_files
from linkrank.sources.text import read_records, write_records


def rows(df):
    return sorted(((r[0], r[1]) for r in df.collect()), key=str)


def test_records_that_begin_with_a_line_feed_survive_small_splits(spark, tmp_path):
    records = [("\n" if i % 2 else "") + f"REVISION {i}" for i in range(300)]
    write_records(spark.createDataFrame([(r,) for r in records], "record string").coalesce(1), str(tmp_path / "r"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "61")
    try:
        assert sorted(r[0] for r in read_records(spark, str(tmp_path / "r")).collect()) == sorted(records)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_long_records_without_their_lines_parse_fast(spark):
    long = "x " * 500_000
    made = spark.createDataFrame([(f"REVISION 1 70\r t 2001-01-01T00:00:00Z u 1\n{long}",), (long,)], "record string")
    parse_revisions(made.limit(1)).collect()
    start = time.monotonic()
    found = parse_revisions(made).collect()
    assert time.monotonic() - start < 5
    assert [r.rev_id for r in found] == [None, None]


def test_word_count_of_a_text_folder(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_bytes(b"one  two\rone\n")
    (tmp_path / "in" / "b.txt").write_bytes(b"two\r\n two")
    counts = word_count_of_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert dict(counts.collect()) == {"one": 2, "two": 3, "": 2}
    written = [line for file in (tmp_path / "out").glob("part-*") for line in file.read_text().splitlines()]
    assert sorted(written) == ["(,2)", "(one,2)", "(two,3)"]
