"""Benchmark passages inside documents, found in one scan of each text.

Every run of ten consecutive words of a test question or answer is a pattern of
one Aho-Corasick automaton. Documents are normalised the same way and scanned
once, whatever the number of items. Matches are kept as word positions, so they
can be mapped back to the original text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.batches import map_rows, read_texts
from linkrank.session import ship_by_value, table_path

ship_by_value(__name__)

WINDOW_WORDS = 10
#: Bytes of benchmark text in one automaton. A larger benchmark is scanned for in several passes.
BLOCK_BYTES = 8_000_000

#: ASCII letters and digits and every byte of a non-ASCII letter belong to words; capitals become small.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def normal_words(text: str | None) -> list[bytes]:
    """Words of a text, lower-cased in ASCII; everything between them is dropped."""
    return (text or "").encode().translate(WORD_BYTES).split()


def joined(words: list[bytes]) -> str:
    """Words with a space on both sides of each, one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def item_windows(items: list[tuple[str | None, str | None]], window: int) -> dict[str, list[str]]:
    """Each pattern with the ids of the items that hold it."""
    found: dict[str, set[str]] = defaultdict(set)
    for item_id, text in items:
        words = normal_words(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            owners = found[joined(words[at : at + window])]
            if item_id is not None:
                owners.add(item_id)
    return {pattern: sorted(owners) for pattern, owners in found.items()}


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """Benchmark rows in blocks of bounded size, one at a time; at least one, which may be empty."""
    block, size, blocks = [], 0, 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL")
    for item_id, text in rows.toLocalIterator():
        block.append((item_id, text))
        size += len(text.encode())
        if size >= BLOCK_BYTES:
            yield block
            block, size, blocks = [], 0, blocks + 1
    if block or not blocks:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Mark the words of each document that lie in a window of a benchmark item.

    Returns ``doc_id, text, n_words, hit_spans, items``, one row per input row.
    ``hit_spans`` holds ``(first, last)`` word positions of maximal marked runs,
    ``items`` the distinct item ids in text order. An item of fewer than
    ``window`` words is one window; an item without words matches nothing. A
    null text has no words. An item without an id marks words but isn't listed.
    """
    found = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<array<long>>)").alias("hit_spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    schema = "doc_id long, text string, n_words long, hit_spans array<array<long>>, items array<string>"
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(item_windows(block, window))
        found = map_rows(found, lambda shared=shared: _scanner(shared.value), schema)
    return found


def _scanner(patterns: dict[str, list[str]]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for pattern, owners in patterns.items():
        automaton.add_word(pattern, (len(pattern), pattern.count(" ") - 1, owners))
    if patterns:
        automaton.make_automaton()

    def work(ids, texts, _, spans, items) -> Iterator[tuple]:
        for doc_id, text, old_spans, old_items in zip(ids, texts, spans, items):
            words = normal_words(text)
            plain = joined(words)
            hits, owners = [], set(old_items)
            for end, (size, count, of) in automaton.iter(plain) if patterns and words else ():
                hits.append((end - size + 1, count))
                owners.update(of)
            marked = [tuple(span) for span in old_spans]
            if hits:
                starts = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), np.uint8) == 32).tolist()
                marked += [(first := bisect_right(starts, at) - 1, first + count - 1) for at, count in hits]
            yield doc_id, text, len(words), merge_spans(marked), sorted(owners)

    return work


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs covered by ``(first, last)`` spans, in order; adjacent ones join."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document come from benchmark items, and from which."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = find_passages(read_texts(spark, data_dir), benchmark)
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0] + 1)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )
