"""Nearest vectors by inner product, found by counting collisions on sorted projections.

Vectors are laid on a sphere on which a larger inner product is a smaller
distance. Rows and queries are dealt into blocks, and each task compares one
block of either. It sorts the rows along single projections and opens a window
around the query on each of them. Windows widen together until enough rows lie
in most of them; only those rows' inner products are worked out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import ship_by_value, table_path

ship_by_value(__name__)

#: Rows, and queries, that one task compares.
BLOCK = 16_384
#: Projections at least; they come in whole sets that are at right angles to each other.
PROJECTIONS = 64
#: Share of the windows that a row must lie in.
COLLISIONS = 0.8
#: Share of a block's rows, and number of rows, that must collide before windows stop widening.
CANDIDATES, LEAST_CANDIDATES = 0.05, 100
#: Half the width of the narrowest windows, and the factor from one level to the next.
NARROWEST, WIDER = 0.05, 1.2


class Block:
    """Vectors sorted along each projection, searchable by inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float) -> None:
        self.ids, self.vectors = ids, vectors
        size = vectors.shape[1] + 1
        random = np.random.default_rng(11)
        bases = [np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(-(-PROJECTIONS // size))]
        self.directions = np.concatenate(bases, 1) * np.sqrt(size)
        # The added coordinate brings all vectors to the same length.
        scaled = vectors / longest
        added = np.sqrt(np.maximum(1 - (scaled * scaled).sum(1, keepdims=True), 0))
        places = np.hstack([scaled, added]) @ self.directions
        order = np.argsort(places, 0)
        self.sorted = np.take_along_axis(places, order, 0).T.copy()
        self.ranks = np.empty(self.sorted.shape, np.uint16)
        np.put_along_axis(self.ranks, order.T, np.arange(len(ids), dtype=np.uint16)[None], 1)
        self.enough = min(len(ids), max(LEAST_CANDIDATES, int(CANDIDATES * len(ids))))
        self.level = 12

    def collisions(self, places: np.ndarray, level: int) -> np.ndarray:
        """In how many of the windows around a query each row lies."""
        reach = NARROWEST * WIDER**level
        windows = [np.searchsorted(line, (at - reach, at + reach)) for line, at in zip(self.sorted, places)]
        first, end = np.array(windows).T.astype(np.int64)
        # A row before the window wraps round to a rank beyond it.
        inside = (self.ranks - first.astype(np.uint16)[:, None]) < (end - first)[:, None].astype(np.uint32)
        return np.add.reduce(inside.view(np.uint8), 0, dtype=np.uint16)

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Rows that collide often enough, at the first level where there are enough of them."""
        places = np.append(query / np.linalg.norm(query), 0) @ self.directions
        least = int(COLLISIONS * len(places))
        found: dict[int, np.ndarray] = {}
        # The search starts where the last query's ended.
        while True:
            if self.level not in found:
                found[self.level] = np.flatnonzero(self.collisions(places, self.level) >= least)
            if len(found[self.level]) < self.enough:
                self.level += 1
            elif self.level == 0 or len(found.get(self.level - 1, found[self.level])) < self.enough:
                return found[self.level]
            else:
                self.level -= 1

    def nearest(self, query_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the nearest rows found, the query's own left out."""
        rows = self.candidates(query)
        rows = rows[self.ids[rows] != query_id]
        scores = (self.vectors[rows] * query).sum(1)
        best = np.lexsort((self.ids[rows], -scores))[:count]
        return self.ids[rows[best]], scores[best]


def distinct_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, one for each id: of several, the first in order."""
    ids = table["id"].to_numpy()
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.lexsort((*vectors.T[::-1], ids))
    first = order[np.r_[True, np.diff(ids[order]) != 0]]
    return ids[first], vectors[first]


def nearest_vectors(rows: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """``query_id, rank, id, score``: the ``count`` rows of largest inner product with each query, nearest first.

    Both tables have ``id long, vector array<double>``. All rows are searched but
    those with the query's own id; ties go to the smaller id. Few true neighbours
    are missed, and scores are exact. Vectors that are null, empty, zero, or hold
    null or non-finite components take no part, nor do rows without an id. Only
    vectors of equal length are compared. An id that occurs repeatedly stands for
    the first of its vectors in order.
    """
    sound = "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity')) AND exists(vector, x -> x <> 0)"
    rows, queries = (df.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).where(sound) for df in (rows, queries))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n_rows, longest = rows.agg(F.count("*"), F.max(length)).first()
    blocks, parts = (n // BLOCK + 1 for n in (n_rows, queries.count()))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        df = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int")).withColumn(other, everywhere)
        return df.withColumn("size", F.size("vector")).groupBy("block", "part", "size")

    def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if rows.num_rows and queries.num_rows:
            ids, vectors = distinct_vectors(rows)
            # Hashing deals somewhat uneven blocks; ranks have room for four times the usual number.
            cuts = range(0, len(ids), 1 << 16)
            for block in (Block(ids[at : at + (1 << 16)], vectors[at : at + (1 << 16)], longest) for at in cuts):
                for query_id, query in zip(*distinct_vectors(queries)):
                    near, scores = block.nearest(query_id, query, count)
                    found.append((np.full(len(near), query_id), near, scores))
        columns = zip(*found) if found else [[np.zeros(0, np.int64)]] * 2 + [[np.zeros(0)]]
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, columns))))

    of_rows, of_queries = dealt(rows, "block", blocks, "part", parts), dealt(queries, "part", parts, "block", blocks)
    found = of_rows.cogroup(of_queries).applyInArrow(compare, "query_id long, id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose id is divisible by 20."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings")).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(rows, rows.where("id % 20 = 0")).withColumnRenamed("id", "vec_id")
