"""Record files read in stretches of any size. Their texts are made up for these tests."""

import gzip
import random

import pytest

from linkrank.sources.text import read_records, write_records


@pytest.mark.parametrize("split", [5, 61, 1000, 1 << 27])
def test_records_are_the_same_at_any_split_size(spark, tmp_path, split):
    rng = random.Random(9)
    records = [rng.choice(["", "\n"]) * (i % 3 == 0) + f"REVISION {i}\nMAIN {'link ' * rng.randint(0, 30)}x" for i in range(min(400, 5 * split))]
    records[20:20] = ["", "", "\nlast", ""]
    text = "".join(f"{record}\n\n" for record in records)
    (tmp_path / "plain").mkdir()
    (tmp_path / "plain" / "one.txt").write_text(text)
    (tmp_path / "plain" / "two.txt").write_text("single\nrecord\n")
    (tmp_path / "packed").mkdir()
    (tmp_path / "packed" / "one.txt.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "packed" / "two.txt.gz").write_bytes(gzip.compress(b"single\nrecord"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        for folder in ("plain", "packed"):
            found = [row.record for row in read_records(spark, str(tmp_path / folder)).collect()]
            assert sorted(found) == sorted([*records, "single\nrecord"])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_written_records_come_back(spark, tmp_path):
    records = ["one\ntwo", "", "\nthree", "four"]
    write_records(spark.createDataFrame([(r,) for r in records], "record string"), str(tmp_path / "out"))
    assert sorted(row.record for row in read_records(spark, str(tmp_path / "out")).collect()) == sorted(records)
    with pytest.raises(ValueError):
        read_records(spark, str(tmp_path / "out"), "aba")
