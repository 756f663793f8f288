"""Shared pieces of the Arrow-batched operators: input columns, batch mapping and bounded caches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import ship_by_value, table_path

ship_by_value(__name__)

#: Entries that a task's cache of words may hold before it starts anew.
CACHE_ENTRIES = 400_000


def read_texts(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """The ``doc_id`` and ``text`` columns of a stored table."""
    return spark.read.parquet(table_path(data_dir, table)).select("doc_id", "text")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id long, text string``: what the text operators read; a null text becomes empty."""
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def release_memory() -> None:
    """Give back to the system what earlier tasks of this Python worker have freed.

    The C library keeps freed memory otherwise, which then is missing in the executor.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def map_rows(df: DataFrame, start: Callable[[], Callable[..., Iterable[tuple[Any, ...]]]], schema: str) -> DataFrame:
    """Turn each Arrow batch into rows.

    ``start`` runs once per task and returns a function that gets one batch's
    columns as Python lists and yields output rows.
    """
    fields = df.sparkSession.createDataFrame([], schema).schema
    names = fields.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        sys.__dict__.pop("_linkrank_kept", None)  # another operator's cache would take this one's memory
        release_memory()
        arrow, work = to_arrow_schema(fields), start()
        for batch in batches:
            # A few hundred rows at a time keep long texts from piling up as Python objects.
            for at in range(0, batch.num_rows, 512):
                rows = list(work(*(column.to_pylist() for column in batch.slice(at, 512).columns)))
                if rows:
                    columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), arrow)]
                    yield pa.RecordBatch.from_arrays(columns, names=names)
        # The worker may idle while others need the memory.
        work = batch = rows = columns = None
        release_memory()

    return df.mapInArrow(run, fields)


def kept_in_worker(key: tuple[str, int], make: Callable[[], Any]) -> Any:
    """What ``make`` returns, kept in the Python worker from task to task: for caches that are costly to fill."""
    kept = sys.__dict__.setdefault("_linkrank_kept", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]


def words_between_spaces(text: str) -> list[str]:
    """Stretches between single spaces and line feeds; empty ones and other white space stay in."""
    return text.replace("\n", " ").split(" ")
