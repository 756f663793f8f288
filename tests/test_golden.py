"""Small hand-made revision logs with known ranks, for all three graph profiles."""

import math

import pytest

from linkrank.plans import ranking, revisions

FOUR_PAGES = [
    "REVISION 1 1 A 2007-01-01T00:00:00Z u 1\nMAIN B C A A\nTALK",
    "REVISION 2 2 B 2007-01-01T00:00:00Z u 1\nMAIN D A B\nTALK",
    "REVISION 3 3 C 2007-01-01T00:00:00Z u 1\nMAIN D B C\nTALK",
]

EDGE_CASES = [
    "REVISION 1 10 A 2007-01-01T00:00:00Z u 1\nMAIN Old1 Old2 Old3 Old4 Old5\nTALK",
    "REVISION 1 11 A 2008-01-01T01:00:00+01:00 u 1\nMAIN B B A Red\nTALK Ignored",
    "REVISION 1 12 A 2008-01-01T00:00:01Z u 1\nMAIN Future\nTALK",
    "REVISION 2 20 B 2007-06-01T00:00:00Z u 1\nMAIN A\nTALK",
    "REVISION 2 21 B 2007-06-01T00:00:00Z u 1\nMAIN C,_D\nTALK",
    "REVISION 3 30 C,_D 2006-01-01T00:00:00Z u 1\nMAIN A\nTALK",
    "REVISION 3 31 C,_D 2007-01-01T00:00:00Z u 1\nMAIN\nTALK",
    "REVISION 4 40 Late 2009-01-01T00:00:00Z u 1\nMAIN A\nTALK",
    "REVISION 5 50 BadTime yesterday u 1\nMAIN A\nTALK",
    "REVISION 6 60 NoLinkLine 2007-01-01T00:00:00Z u 1\nTALK",
    "REVISION 7 70\nMAIN A\nTALK",
    "MAIN A\nTALK",
]

CUTOFF = "2008-01-01T00:00:00Z"


def log_dir(spark, tmp_path, records):
    path = tmp_path / "tables"
    spark.createDataFrame([(r,) for r in records], "record string").write.parquet(str(path / "revision_log.parquet"))
    return str(path)


def ranks(df):
    return {r["title"]: r["rank"] for r in df.collect()}


def close(actual, expected):
    assert set(actual) == set(expected), (sorted(actual), sorted(expected))
    for k, v in expected.items():
        assert math.isclose(actual[k], v, abs_tol=1e-12), (k, actual[k], v)


@pytest.mark.parametrize(
    "rounds,expected",
    [
        (0, {"A": 1.0, "B": 1.0, "C": 1.0, "D": 1.0}),
        (1, {"A": 0.575, "B": 1.0, "C": 0.575, "D": 1.0}),
        (2, {"A": 0.575, "B": 0.63875, "C": 0.394375, "D": 0.819375}),
    ],
)
def test_four_pages_default_profile(spark, tmp_path, rounds, expected):
    d = log_dir(spark, tmp_path, FOUR_PAGES)
    close(ranks(ranking.default_ranks(spark, d, CUTOFF, rounds)), expected)


def test_four_pages_existing_profile(spark, tmp_path):
    d = log_dir(spark, tmp_path, FOUR_PAGES)
    close(ranks(ranking.existing_ranks(spark, d, CUTOFF, 2)), {"A": 0.575, "B": 0.63875, "C": 0.394375})


@pytest.mark.parametrize(
    "rounds,expected",
    [
        (1, {"A": 1.0, "B": 0.575, "C,_D": 1.0, "Red": 0.575, "BadTime": 0.15}),
        (2, {"A": 0.2775, "B": 0.575, "C,_D": 0.63875, "Red": 0.575, "BadTime": 0.15}),
    ],
)
def test_edge_cases_default_profile(spark, tmp_path, rounds, expected):
    d = log_dir(spark, tmp_path, EDGE_CASES)
    close(ranks(ranking.default_ranks(spark, d, CUTOFF, rounds)), expected)


@pytest.mark.parametrize(
    "rounds,expected",
    [(1, {"A": 0.575, "B": 0.575, "C,_D": 0.575}), (2, {"A": 0.394375, "B": 0.394375, "C,_D": 0.394375})],
)
def test_edge_cases_existing_profile(spark, tmp_path, rounds, expected):
    d = log_dir(spark, tmp_path, EDGE_CASES)
    close(ranks(ranking.existing_ranks(spark, d, CUTOFF, rounds)), expected)


@pytest.mark.parametrize(
    "rounds,expected",
    [(1, {"A": 0.7875, "B": 0.575, "C,_D": 0.575}), (2, {"A": 0.56171875, "B": 0.4846875, "C,_D": 0.394375})],
)
def test_edge_cases_multigraph(spark, tmp_path, rounds, expected):
    d = log_dir(spark, tmp_path, EDGE_CASES)
    close(ranks(ranking.rank_log_multigraph(spark, d, CUTOFF, rounds)), expected)


def test_repeated_records_change_nothing(spark, tmp_path):
    once = ranks(ranking.default_ranks(spark, log_dir(spark, tmp_path / "a", EDGE_CASES), CUTOFF, 3))
    twice = ranks(ranking.default_ranks(spark, log_dir(spark, tmp_path / "b", EDGE_CASES * 2), CUTOFF, 3))
    close(twice, once)


def test_quarantine_reasons(spark, tmp_path):
    records = EDGE_CASES + ["", "\n\n"]
    d = log_dir(spark, tmp_path, records)
    got = sorted((r["record"], r["reason"]) for r in revisions.quarantine_invalid_records(spark, d).collect())
    assert got == sorted(
        [
            ("", "empty"),
            ("\n\n", "empty"),
            ("MAIN A\nTALK", "no_header"),
            ("REVISION 7 70\nMAIN A\nTALK", "no_title"),
            ("REVISION 6 60 NoLinkLine 2007-01-01T00:00:00Z u 1\nTALK", "no_links"),
            ("REVISION 5 50 BadTime yesterday u 1\nMAIN A\nTALK", "bad_time"),
        ]
    )


def test_unreadable_cutoff_is_rejected_before_work(spark, tmp_path):
    with pytest.raises(ValueError):
        ranking.rank_log_all(spark, str(tmp_path / "missing"), cutoff="2008-02-30")


def test_negative_rounds_rejected(spark, tmp_path):
    d = log_dir(spark, tmp_path, FOUR_PAGES)
    with pytest.raises(ValueError):
        ranking.default_ranks(spark, d, CUTOFF, -1)


def test_rank_outputs_text_in_position_order(spark, tmp_path):
    d = log_dir(spark, tmp_path, FOUR_PAGES)
    out = str(tmp_path / "pairs")
    result = {r["title"]: (r["rank"], r["position"]) for r in ranking.rank_log_all(spark, d, CUTOFF, 2, out_path=out).collect()}
    lines = [r["value"] for r in spark.read.text(out).collect()]
    assert [line[1] for line in lines] == ["D", "B", "A", "C"]
    for position, line in enumerate(lines, start=1):
        title, rank = line[1:-1].split(",")
        assert result[title] == (float(rank), position)
        assert rank == repr(float(rank))
    with pytest.raises(Exception):
        ranking.rank_log_all(spark, d, CUTOFF, 2, out_path=out)


def test_parse_fields(spark, tmp_path):
    d = log_dir(spark, tmp_path, ["REVISION 9 x12 T_(a) 2008-03-01T13:00:00+01:00 u 1\nMAIN  a  MAIN b a \nMAIN c\nTALK d"])
    row = revisions.parse_revisions(spark, d).collect()[0]
    assert row["page_id"] == 9 and row["rev_id"] is None and row["title"] == "T_(a)"
    assert row["ts_text"] == "2008-03-01T13:00:00+01:00"
    assert row["links"] == ["c"]


@pytest.mark.parametrize(
    "profile,expected",
    [
        ("all", {"A": 0.2775, "B": 0.575, "C,_D": 0.63875, "Red": 0.575, "BadTime": 0.15}),
        ("existing", {"A": 0.394375, "B": 0.394375, "C,_D": 0.394375}),
        ("multigraph", {"A": 0.56171875, "B": 0.4846875, "C,_D": 0.394375}),
    ],
)
def test_ranks_from_a_text_dump(spark, tmp_path, profile, expected):
    from linkrank.sources.text import read_records

    dump = tmp_path / "dump.txt"
    dump.write_text("\n\n".join(EDGE_CASES) + "\n\n")
    records = read_records(spark, str(dump))
    close(ranks(ranking.rank_records(records, CUTOFF, 2, profile)), expected)


def test_unknown_profile_rejected(spark, tmp_path):
    from linkrank.sources.text import read_records

    dump = tmp_path / "dump.txt"
    dump.write_text("\n\n".join(FOUR_PAGES))
    with pytest.raises(ValueError):
        ranking.rank_records(read_records(spark, str(dump)), CUTOFF, 1, "weighted")
