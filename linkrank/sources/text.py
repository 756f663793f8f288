"""Text files in and out: multi-line records, plain lines, and ordered line exports.

Records are separated by a blank line (``LF LF``). A record may itself begin
with a line feed, so a task that starts inside a run of line feeds can't tell
which two of them separate. Files are therefore read by single lines, which
split safely. Each task puts the records together that it sees whole, and what
is left at the borders of its stretch of file is joined afterwards.

Writers use Spark's default ``errorifexists`` mode: writing to an existing
folder fails instead of overwriting earlier results.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import ship_by_value

ship_by_value(__name__)

RECORD_SEPARATOR = "\n\n"
#: What a piece of a stretch of file is.
RECORD, HEAD, TAIL = 0, 1, 2


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records of each stretch of file, its lines before the first of them (head) and after the last (tail).

    Blank lines between two others end a record. The second of them belongs to
    the next record, and each further pair is an empty record.
    """
    names = ["file", "start", "kind", "record"]
    stretch, lines, blank, seen, whole = None, [], 0, False, False
    for batch in batches:
        rows = []
        for line, *place in zip(*(column.to_pylist() for column in batch.columns)):
            if place != stretch:
                if stretch:
                    rows.append((*stretch, TAIL if whole else HEAD, "\n".join(lines)))
                stretch, lines, blank, seen, whole = place, [], 0, False, False
            if line and seen and blank:
                rows.append((*stretch, RECORD if whole else HEAD, "\n".join(lines[:-blank])))
                rows += [(*stretch, RECORD, "")] * ((blank - 1) // 2)
                lines, whole = [""] * ((blank - 1) % 2), True
            lines.append(line)
            blank, seen = (0, True) if line else (blank + 1, seen)
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))
    if stretch:
        last = (*stretch, TAIL if whole else HEAD, "\n".join(lines))
        yield pa.RecordBatch.from_pydict({name: [value] for name, value in zip(names, last)})


def read_records(spark: SparkSession, path: str, sep: str = RECORD_SEPARATOR) -> DataFrame:
    """One row per separator-delimited record: ``record string``.

    Records are the same however files are split or compressed. The line feed
    that ends a file's last line isn't part of a record. Separators other than a
    blank line must not overlap themselves.
    """
    if sep != RECORD_SEPARATOR:
        if any(sep.startswith(sep[at:]) for at in range(1, len(sep))):
            raise ValueError(f"records can't be told apart by {sep!r}, which overlaps itself")
        return spark.read.text(path, lineSep=sep).withColumnRenamed("value", "record")
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    pieces = lines.mapInArrow(_pieces, "file long, start long, kind long, record string")
    # One or two short rows for each stretch of file: a record that crosses borders runs from a tail to the next head.
    order = Window.partitionBy("file").orderBy("start", "kind")
    borders = pieces.where(F.col("kind") != RECORD).withColumn("run", F.count(F.when(F.col("kind") == TAIL, 1)).over(order))
    runs = borders.groupBy("file", "run").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "record"))).alias("parts"))
    parts = F.split(F.concat(F.array_join("parts.record", "\n"), F.lit("\n")), RECORD_SEPARATOR, -1)
    joined = runs.select(parts.alias("parts")).select(
        F.explode(F.expr("if(element_at(parts, -1) = '', slice(parts, 1, size(parts) - 1), parts)")).alias("record")
    )
    # Only the last part can still end with the line feed that ended its last line.
    joined = joined.select(F.regexp_replace("record", r"\n\z", "").alias("record"))
    return pieces.where(F.col("kind") == RECORD).select("record").union(joined)


def write_records(records: DataFrame, path: str, record_col: str = "record", sep: str = RECORD_SEPARATOR) -> None:
    """Write compressed text files with the separator (a blank line by default) after each record."""
    records.select(F.col(record_col).alias("value")).write.text(path, lineSep=sep, compression="gzip")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line: ``value string``."""
    return spark.read.text(path)


def write_lines(lines: DataFrame, path: str, line: str | Column = "line") -> None:
    """Write one text line per row, in the DataFrame's current partition order."""
    col = F.col(line) if isinstance(line, str) else line
    lines.select(col.alias("value")).write.text(path)


def tsv_line(key: Column, value: Column) -> Column:
    """``key TAB value`` with no quoting."""
    return F.concat(key, F.lit("\t"), value)


def pair_line(key: Column, value: Column) -> Column:
    """``(key,value)``; the key is written unchanged, commas included."""
    return F.concat(F.lit("("), key, F.lit(","), value, F.lit(")"))
