"""Word count operators over text lines.

Counting is a partial (map-side) aggregation followed by one shuffle by word,
so a very frequent word costs one partial count per task, never one row per
occurrence in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import tokens


def token_rows(lines: DataFrame, mode: str = "whitespace", line_col: str = "line") -> DataFrame:
    """One ``word`` row per token occurrence of every line."""
    return lines.select(F.explode(tokens(F.col(line_col), mode)).alias("word"))


def token_table(lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """``source, line_no, token_no, token``: every token with its 1-based position in its line."""
    return lines.select(
        "source", "line_no", F.posexplode(tokens(F.col("line"), mode)).alias("pos", "token")
    ).select("source", "line_no", (F.col("pos") + 1).cast("int").alias("token_no"), "token")


def word_counts(lines: DataFrame, mode: str = "whitespace", line_col: str = "line") -> DataFrame:
    """``word, count`` over every input line (repeated lines included)."""
    return token_rows(lines, mode, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def merge_counts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch's ``word, count`` rows into stored counts (new words inserted)."""
    return stored.unionByName(batch).groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


def shard_of(word, shards: int = 4):
    """Fixed shard number ``0 .. shards-1`` of a word (a hash of the word alone)."""
    return F.pmod(F.xxhash64(word), F.lit(shards)).cast("int")


def word_index(lines: DataFrame) -> DataFrame:
    """``word, source, occurrences, lines``: where each whitespace token occurs; ``lines`` ascend.

    Rows equal in ``source`` and ``line_no`` count once.
    """
    words = lines.dropDuplicates(["source", "line_no"]).select(
        "source", "line_no", F.explode(tokens(F.col("line"), "whitespace")).alias("word")
    )
    return words.groupBy("word", "source").agg(
        F.count(F.lit(1)).alias("occurrences"), F.array_sort(F.collect_set("line_no")).alias("lines")
    )
