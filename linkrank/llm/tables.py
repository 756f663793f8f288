"""Intermediate tables and bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import fresh_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as stored once in the shared folder: later steps re-read it, whatever executors are lost."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Words of 64 bits in the filter that goes ahead of a join; bounds what is broadcast.
FILTER_WORDS = 1 << 16


def rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``ids``, a table of distinct ``doc_id``.

    A bit filter of fixed size goes to all tasks first, so that texts of most
    other documents aren't shuffled. However many ids there are, it only lets
    more rows through to the join that decides.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_WORDS * 64))
    word, bit = F.floor(place / 64).cast("int"), F.expr("shiftleft(1L, cast(pmod(xxhash64(doc_id), 64) as int))")
    bits = ids.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    likely = docs.withColumn("_word", word).join(F.broadcast(bits), "_word")
    return likely.where(F.col("_bits").bitwiseAND(bit) != 0).drop("_word", "_bits").join(ids, "doc_id")


#: Parts that the rows of one label are split into while a sample is drawn evenly.
LABEL_PARTS = 64


def bucket(doc_id: str, buckets: int):
    """The fold of a row: crc32 of the id's decimal text, modulo ``buckets``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % buckets


def sample_of_texts(
    labelled: DataFrame, docs: DataFrame, label: str, rows: int, evenly: bool = False
) -> list[tuple[str, object]]:
    """``(text, label)`` of at most ``rows`` labelled documents, the same ones each time.

    Ids are picked by their hash before any text is read, so the sample's size
    bounds what reaches the driver. ``evenly`` takes documents of all labels in
    turn, so that rare ones aren't missed.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = labelled.select("doc_id", label)
    if evenly:
        # A common label is thinned out in parts first, so that no task gets all of its rows.
        for keys in ([label, F.pmod(F.hash("doc_id"), F.lit(LABEL_PARTS))], [label]):
            turn = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
            picked = picked.withColumn("turn", turn).where(F.col("turn") <= rows)
        order = [F.col("turn"), *order]
    picked = picked.orderBy(*order).limit(rows).select("doc_id", label)
    found = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where("text IS NOT NULL")
    return [(row["text"], row[label]) for row in found.select("doc_id", "text", label).orderBy("doc_id", "text").collect()]
