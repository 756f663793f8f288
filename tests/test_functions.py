"""Column functions: timestamps, tokenizers, numbers, link codecs and saved state lines."""

import pytest
from pyspark.sql import functions as F

from linkrank.functions.numbers import parse_decimal, shortest_decimal
from linkrank.functions.text import pack_links, space_tokens, unpack_links, whitespace_tokens
from linkrank.functions.timestamps import epoch_ms, parse_cutoff, parse_instant, utc_hour_start, utc_iso, utc_month
from linkrank.sources.state import parse_state_lines


@pytest.mark.parametrize(
    "text,ms,iso",
    [
        ("2008-03-01T12:00:00Z", 1204372800000, "2008-03-01T12:00:00Z"),
        ("2008-03-01T13:00:00+01:00", 1204372800000, "2008-03-01T12:00:00Z"),
        ("2008-03-01", None, None),
        ("2008-03-01T12:00:00.5Z", None, None),
        ("2007-09-21T17:46:13+0:00", None, None),
        ("2008-02-30T00:00:00Z", None, None),
        ("", None, None),
        ("yesterday", None, None),
    ],
)
def test_timestamps(spark, text, ms, iso):
    row = (
        spark.createDataFrame([(text,)], "s string")
        .select(parse_instant(F.col("s")).alias("ts"))
        .select(epoch_ms(F.col("ts")).alias("ms"), utc_iso(F.col("ts")).alias("iso"))
        .collect()[0]
    )
    assert (row["ms"], row["iso"]) == (ms, iso)


def test_rendering_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2007-12-31T23:30:00-03:00",)], "s string").select(parse_instant(F.col("s")).alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(
            utc_iso(F.col("ts")).alias("iso"), utc_month(F.col("ts")).cast("string").alias("m"),
            F.unix_seconds(utc_hour_start(F.col("ts"))).alias("h"),
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["iso"] == "2008-01-01T02:30:00Z"
    assert row["m"] == "2008-01-01"
    assert row["h"] == 1199152800


def test_parse_cutoff():
    assert parse_cutoff("2007-07-01T02:00:00+02:00").isoformat() == "2007-07-01T00:00:00+00:00"
    for bad in ["2008-02-30T00:00:00Z", "2008-01-01", "soon", None]:
        with pytest.raises(ValueError):
            parse_cutoff(bad)


TOKEN_CASES = [
    ("a b a", ["a", "b", "a"], ["a", "b", "a"]),
    (" a  b ", ["", "a", "", "b"], ["a", "b"]),
    ("a\tb", ["a\tb"], ["a", "b"]),
    ("", [""], []),
    ("   ", [], []),
    ("The the, the", ["The", "the,", "the"], ["The", "the,", "the"]),
    ("a\u000bb c", ["a\u000bb", "c"], ["a\u000bb", "c"]),
    ("x y\r", ["x y\r"], ["x y"]),
    ("p\fq", ["p\fq"], ["p", "q"]),
]


@pytest.mark.parametrize("line,space,white", TOKEN_CASES)
def test_tokenizers(spark, line, space, white):
    row = spark.createDataFrame([(line,)], "line string").select(
        space_tokens(F.col("line")).alias("s"), whitespace_tokens(F.col("line")).alias("w")
    ).collect()[0]
    assert row["s"] == space
    assert row["w"] == white


def test_shortest_decimal(spark):
    values = [1.0, 0.575, 0.15000000000000002, 2.82879384806159e17, 1e-07, 0.3644259268923298, -0.5]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", shortest_decimal(F.col("x")).alias("s")).collect()
    got = {r["x"]: r["s"] for r in rows}
    assert got[1.0] == "1.0" and got[0.575] == "0.575" and got[1e-07] == "0.0000001"
    assert got[2.82879384806159e17] == "282879384806159000.0"
    for r in rows:
        assert float(r["s"]) == r["x"]


def test_parse_decimal(spark):
    texts = ["0.575", "-0.5", "1e3", "n/a", "", "1,25", "NaN", "1e999", "+2", ".5", "5."]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_decimal(F.col("t")).alias("v")).collect()
    got = {r["t"]: r["v"] for r in rows}
    assert got == {"0.575": 0.575, "-0.5": -0.5, "1e3": 1000.0, "n/a": None, "": None, "1,25": None,
                   "NaN": None, "1e999": None, "+2": 2.0, ".5": None, "5.": None}


def test_link_codec(spark):
    rows = spark.createDataFrame([(["a", "b"],), ([],), (["c,d"],)], "links array<string>").select(
        "links", pack_links(F.col("links")).alias("p")
    ).select("links", "p", unpack_links(F.col("p")).alias("u")).collect()
    assert [(r["p"], r["u"] == r["links"]) for r in rows] == [("a,b", True), ("", True), ("c,d", False)]


def test_state_lines(spark):
    # Made-up saved state lines, including junk and a conflicting title.
    lines = ["A\t1.0\tB,C", "B\t0.575\t", "C\t0.15", "junk", "D\tn/a\tX", "\t1.0\tX", "E\t1\tX,,Y,X",
             "F\t1.0", "F\t2.0", "A\t1.0\tB,C", "|G\t0.5\tA"]
    rows, rejected = parse_state_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    got = {r["title"]: (r["rank"], r["links"]) for r in rows.collect()}
    assert got == {"A": (1.0, ["B", "C"]), "B": (0.575, []), "C": (0.15, []), "E": (1.0, ["X", "Y", "X"]), "|G": (0.5, ["A"])}
    reasons = sorted((r["line"], r["reason"]) for r in rejected.collect())
    assert ("F\t1.0", "conflict") in reasons and ("junk", "unreadable") in reasons and len(reasons) == 5
