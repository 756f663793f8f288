"""Approximate summaries in bounded memory: distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that each summary tracks; estimates are off by a few times the tokens divided by this.
TRACKED_WORDS = 100_000


def heavy_hitters(words: DataFrame, report_share: float = 0.004) -> DataFrame:
    """Words whose estimated count reaches ``report_share`` of all tokens: ``word, est_count``."""
    most = int(1 / report_share) + 1
    summary = words.agg(
        F.expr(f"approx_top_k(word, {most}, {TRACKED_WORDS})").alias("top"), F.count("word").alias("total")
    )
    found = summary.select("total", F.explode("top").alias("top"))
    return found.where(F.col("top.count") >= F.lit(report_share) * F.col("total")).select(
        F.col("top.item").alias("word"), F.col("top.count").cast("double").alias("est_count")
    )


def approx_distinct(values: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct values (relative std. error ``rsd``)."""
    return values.agg(F.approx_count_distinct(column, rsd).cast("double").alias("estimate"))
