"""A stored history of revisions, in folders by month, to which loads are added without repeats."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.timestamps import utc_month
from linkrank.operators.revisions import REVISION_COLUMNS

SCHEMA = "title string, rev_id bigint, ts timestamp, links array<string>, month date"


class RevisionArchive:
    """Parquet table of distinct revisions below ``path``; ``month`` is the UTC month of ``ts``.

    Revisions equal in all of title, revision id, time and links are one, NULL
    counting as equal to NULL. Loading the same rows again therefore adds nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create(self, revisions: DataFrame) -> None:
        """Start the table with these revisions; fails if the folder exists."""
        self._write(self._distinct(revisions), "errorifexists")

    def add(self, revisions: DataFrame) -> None:
        """Add those revisions that aren't stored yet. Only the months they are of are compared."""
        months = [row.month for row in revisions.select(utc_month(F.col("ts")).alias("month")).distinct().collect()]
        alike = F.col("month").isin([month for month in months if month]) | (F.col("month").isNull() & F.lit(None in months))
        stored = self.read().where(alike).select(*(F.col(name).alias(f"_{name}") for name in (*REVISION_COLUMNS, "month")))
        same = reduce(and_, (F.col(name).eqNullSafe(F.col(f"_{name}")) for name in (*REVISION_COLUMNS, "month")))
        self._write(self._distinct(revisions).join(stored, same, "left_anti"), "append")

    def read(self) -> DataFrame:
        """All revisions; a filter on ``month`` reads only those months."""
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def _distinct(self, revisions: DataFrame) -> DataFrame:
        return revisions.select(*REVISION_COLUMNS).distinct().withColumn("month", utc_month(F.col("ts")))

    def _write(self, rows: DataFrame, mode: str) -> None:
        # Rebalancing gives a small month one file and splits a large one over tasks.
        rows.hint("rebalance", "month").write.partitionBy("month").mode(mode).parquet(self.path)
