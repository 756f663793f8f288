"""Saved rank state: ``title, rank, links`` as a table or as ``title TAB rank TAB a,b,c`` text.

Text state is what an earlier batch run left behind; reading it validates
every line and sets aside what cannot be trusted instead of guessing:

* a line without TAB, with an empty title, or whose rank is not a finite
  decimal number is unreadable;
* exact repeated lines count once; a title with two or more different readable
  lines is a conflict and gets no row.

Writing text refuses titles or links that contain a comma or TAB, because such
values would be split differently when read back; they are reported instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.numbers import parse_decimal, shortest_decimal
from linkrank.functions.text import pack_links, unpack_links

STATE_COLUMNS = ["title", "rank", "links"]
# Characters that cannot appear in a title or link of text state (field and list separators).
TEXT_UNSAFE = "[,\t]"


def parse_state_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Parse state text lines into ``(rows, rejected)``.

    ``rows``: ``title, rank, links``, one per title. ``rejected``: ``line, reason``
    with reason ``unreadable`` or ``conflict`` (one row per distinct line).
    """
    line = F.col(line_col)
    fields = F.split(line, "\t", -1)
    staged = lines.select(
        line.alias("line"),
        F.get(fields, 0).alias("title"),
        F.get(fields, 1).alias("rank_text"),
        F.get(fields, 2).alias("links_text"),
        F.size(fields).alias("_n"),
    ).withColumn("rank", parse_decimal(F.col("rank_text")))
    readable = (F.col("_n") >= 2) & (F.col("title") != "") & F.col("rank").isNotNull()
    distinct_lines = staged.dropDuplicates(["line"])
    unreadable = distinct_lines.where(~readable).select("line", F.lit("unreadable").alias("reason"))
    good = distinct_lines.where(readable)
    per_title = good.groupBy("title").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.first("rank").alias("rank"),
        F.first("links_text").alias("links_text"),
    )
    rows = per_title.where(F.col("_lines") == 1).select(
        "title",
        "rank",
        F.coalesce(unpack_links(F.col("links_text")), F.array().cast("array<string>")).alias("links"),
    )
    conflicted = per_title.where(F.col("_lines") > 1).select("title")
    conflicts = good.join(conflicted, "title", "left_semi").select("line", F.lit("conflict").alias("reason"))
    return rows, unreadable.unionByName(conflicts)


def text_safe(title: Column, links: Column) -> Column:
    """True when neither the title nor any link holds a comma or TAB."""
    return ~title.rlike(TEXT_UNSAFE) & (F.size(F.filter(links, lambda x: x.rlike(TEXT_UNSAFE))) == 0)


def state_line(title: Column, rank: Column, links: Column) -> Column:
    """``title TAB rank TAB a,b,c`` with the rank in shortest round-trip decimal text."""
    return F.concat_ws("\t", title, shortest_decimal(rank), pack_links(links))


def write_state_table(state: DataFrame, path: str) -> None:
    state.select(*STATE_COLUMNS).write.parquet(path)


def write_state_text(state: DataFrame, path: str) -> DataFrame:
    """Write text-safe rows as state lines; return the rows that could not be written."""
    marked = state.withColumn("_safe", text_safe(F.col("title"), F.col("links")))
    marked.where("_safe").select(state_line(F.col("title"), F.col("rank"), F.col("links")).alias("value")).write.text(path)
    return marked.where(~F.col("_safe")).select(*STATE_COLUMNS)


def read_state_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read state text written by :func:`write_state_text` (or any compatible run)."""
    return parse_state_lines(spark.read.text(path).withColumnRenamed("value", "line"))
