"""Readers for the stored input tables of a wiki data folder.

Each reader names only the columns its jobs need, so Parquet scans read no
other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw revision records: ``record string``."""
    return read_table(spark, data_dir, "revision_log").select("record")


def revision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed change feed of newer revisions."""
    return read_table(spark, data_dir, "revision_feed")


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines: ``source, line_no, line``."""
    return read_table(spark, data_dir, "corpus_lines").select("source", "line_no", "line")


def rank_state_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved rank state as text lines: ``line``."""
    return read_table(spark, data_dir, "rank_state_lines").select("line")


def snapshot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants at which the graph is wanted: ``point_id, cutoff, label``."""
    return read_table(spark, data_dir, "snapshot_points").select("point_id", "cutoff", "label")
