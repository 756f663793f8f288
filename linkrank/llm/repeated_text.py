"""Removal of long byte strings that occur more than once anywhere in a corpus.

Sorting every suffix of a corpus moves far more data than the corpus holds, so
suffixes are first sorted out by anchors. Of the places in a string of full
length, the one with the least hash is its anchor; equal strings have equal
anchors in the same place. Neighbouring starts that share an anchor form a run,
and only runs whose anchor occurs again are looked at further. If a whole run
recurs, so do all strings in it. Else its strings are compared one by one with
those of the other runs of that anchor. Prefix hashes give the hash of any
string in one step throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.batches import map_rows, read_texts
from linkrank.session import ship_by_value

ship_by_value(__name__)

#: Length in bytes from which a repeated string is removed.
REPEATED_BYTES = 200
#: Starts handled at once; texts beyond that are worked through in pieces.
PIECE_STARTS = 1 << 20
#: Bytes of text whose runs a task compares before it hands them on.
SETTLED_BYTES = 1 << 22
RUN_COLUMNS = ["key", "content", "doc_id", "start", "count", "known", "shared"]
PLACE = np.uint64((1 << 21) - 1)
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


KNOWN_POWERS: dict[tuple[int, int], np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, from 0 on; a task works each table out once."""
    if (base, count) not in KNOWN_POWERS:
        values = np.full(count, base, np.uint64)
        values[0] = 1
        KNOWN_POWERS[base, count] = np.cumprod(values)
    return KNOWN_POWERS[base, count]


class PrefixHashes:
    """Hash of any part of a byte string, from running sums."""

    def __init__(self, text: np.ndarray) -> None:
        room = 1 << max(12, int(len(text)).bit_length())
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[text] * powers(BASE, room)[: len(text)], out=self.sums[1:])
        self.shift = powers(pow(BASE, -1, 1 << 64), room)

    def parts(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.shift[: len(self.sums)][starts]
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


def least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """Minimum of each value and the ``reach - 1`` after it."""
    size = 1
    while size * 2 <= reach:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (reach - size)], values[reach - size :])


def find_runs(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: anchor hash, hash of the run's whole content, first start, count."""
    gram = length * 5 // 8
    reach = length - gram + 1
    found = []
    for at in range(0, len(text) - length + 1, PIECE_STARTS):
        piece = text[at : at + PIECE_STARTS + length - 1]
        hashes = PrefixHashes(piece)
        grams = hashes.parts(slice(0, len(piece) - gram + 1), slice(gram, None))
        anchors = least_in_reach((grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), reach) & PLACE
        starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        counts = np.diff(np.r_[starts, len(anchors)])
        anchor = anchors[starts].astype(np.int64)
        content = hashes.parts(starts, starts + counts - 1 + length) + ((anchor - starts) * 2 + 1).astype(np.uint64)
        found.append((grams[anchor].view(np.int64), content.view(np.int64), starts + at, counts))
    return tuple(map(np.concatenate, zip(*found)))


def as_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def settle_repeated(
    anchor: np.ndarray, content: np.ndarray, start: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, ...]:
    """``key, content, start, count, known, shared`` of what other tasks need to see of these runs.

    Of equal runs one is left, and what all of them cover follows as runs that
    are ``known`` to recur. Of differing runs with one anchor (then ``shared``)
    the first is looked up by that anchor, the others by anchor and content. A
    passage in very many texts thus puts a few rows from each task under one key.
    """
    _, first, which, times = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
    first.sort()
    again = times[which] > 1
    begins, ends = start[again], (start + count)[again]
    opens = np.flatnonzero(np.r_[True, begins[1:] != ends[:-1]][: len(ends)])
    covered = begins[opens]
    sizes = ends[np.r_[opens, len(ends)][1:] - 1] - covered
    _, heads, which, times = np.unique(anchor[first], return_index=True, return_inverse=True, return_counts=True)
    shared = times[which] > 1
    others = shared.copy()
    others[heads] = False
    none = np.zeros(len(covered), np.int64)
    return (
        # Known runs need no partner; a key of their own spreads them over tasks.
        np.r_[np.where(others, anchor[first] ^ content[first], anchor[first]), ~(anchor[again][opens] + covered)],
        np.r_[content[first], none],
        np.r_[start[first], covered],
        np.r_[count[first], sizes],
        np.r_[np.zeros(len(first), bool), np.ones(len(covered), bool)],
        np.r_[shared, none > 0],
    )


def runs_of_texts(ids: list[int], texts: list[np.ndarray], length: int) -> pa.RecordBatch:
    """Settled runs of several texts, which are laid end to end with a gap between them."""
    places = np.cumsum([0, *(len(text) + 1 for text in texts)])
    found = [find_runs(text, length) for text in texts]
    shifted = [(anchor, content, start + at, count) for (anchor, content, start, count), at in zip(found, places)]
    key, content, start, count, known, shared = settle_repeated(*map(np.concatenate, zip(*shifted)))
    text = np.searchsorted(places, start, "right") - 1
    columns = (key, content, np.array(ids, np.int64)[text], start - places[text], count.astype(np.int32), known, shared)
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=RUN_COLUMNS)


def anchored_runs(texts: DataFrame, length: int) -> DataFrame:
    """``key, content, doc_id, start, count, known, shared`` of the runs in all texts, settled within each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                coded = as_bytes(text.as_py())
                if len(coded) < length:
                    continue
                ids.append(doc_id.as_py())
                held.append(coded)
                size += len(coded)
                if size >= SETTLED_BYTES:
                    yield runs_of_texts(ids, held, length)
                    ids, held, size = [], [], 0
        if ids:
            yield runs_of_texts(ids, held, length)

    return texts.mapInArrow(run, "key long, content long, doc_id long, start long, count int, known boolean, shared boolean")


def string_hashes(texts: DataFrame, length: int) -> DataFrame:
    """``hash, doc_id, start, asked`` of each string in the ``runs`` beside a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_id, text, runs = (batch[name][row].as_py() for name in ("doc_id", "text", "runs"))
                hashes = PrefixHashes(as_bytes(text))
                starts = np.concatenate([np.arange(run["start"], run["start"] + run["count"]) for run in runs])
                asked = np.repeat([run["asked"] for run in runs], [run["count"] for run in runs])
                found = hashes.parts(starts, starts + length).view(np.int64)
                columns = [pa.array(x) for x in (found, np.full(len(starts), doc_id), starts, asked)]
                yield pa.RecordBatch.from_arrays(columns, names=["hash", "doc_id", "start", "asked"])

    return texts.mapInArrow(run, "hash long, doc_id long, start long, asked boolean")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id, start, count``: starts of strings of ``length`` bytes that also start elsewhere.

    All columns of ``texts`` go into the join, so a later join of the same table can use its shuffled rows again.
    """
    same_key, same_run = Window.partitionBy("key"), Window.partitionBy("key", "content")
    runs = (
        anchored_runs(texts.select("doc_id", "text"), length)
        .withColumn("of_key", F.count("*").over(same_key))
        .where("of_key > 1 or known or shared")
        .withColumn("of_run", F.count("*").over(same_run))
        .withColumn("first", F.min(F.struct("doc_id", "start")).over(same_run))
        .withColumn("shared", F.max("shared").over(same_run))
    )
    whole = runs.where("of_run > 1 or known").select("doc_id", "start", "count")
    # One of several equal runs stands for all of them where other runs have the same anchor.
    stands = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.start") == F.col("start"))
    partly = runs.where((F.col("shared") | (F.col("of_key") > F.col("of_run"))) & stands & ~F.col("known"))
    partly = partly.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "count", (F.col("of_run") == 1).alias("asked"))).alias("runs")
    )
    strings = string_hashes(texts.join(partly, "doc_id"), length)
    again = strings.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    single = strings.where("asked").join(again, "hash").select("doc_id", "start", F.lit(1).alias("count"))
    return whole.union(single)


def merged_spans(starts: list | None, length: int) -> list[list[int]]:
    """Maximal byte ranges covered by the strings of ``length`` bytes that begin at the given runs of starts."""
    spans: list[list[int]] = []
    for start, end in sorted((x["start"], x["start"] + x["count"] - 1 + length) for x in starts or ()):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([start, end])
    return spans


def map_marked(docs: DataFrame, length: int, finish: Callable[..., tuple], columns: str, *keep: str) -> DataFrame:
    """``doc_id``, what ``finish`` makes of a text and its repeated spans, and a struct of the columns in ``keep``.

    All of it is one Python step: each further one in a task would hold texts in another worker's memory.
    """
    rest = F.struct(F.lit(None).cast("int").alias("_"), *(F.col(name) for name in keep))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), rest.alias("rest"))
    texts = texts.where("doc_id IS NOT NULL")
    starts = repeated_spans(texts, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("starts"))

    def start():
        return lambda ids, texts, others, found: (
            (doc_id, *finish(text, merged_spans(starts, length)), other)
            for doc_id, text, other, starts in zip(ids, texts, others, found)
        )

    joined = texts.join(starts, "doc_id", "left").select("doc_id", "text", "rest", "starts")
    return map_rows(joined, start, f"doc_id long, {columns}, rest {joined.schema['rest'].dataType.simpleString()}")


def find_repeated(docs: DataFrame, length: int = REPEATED_BYTES) -> DataFrame:
    """Mark every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Returns ``doc_id, text, spans``, one row per document: ``spans`` holds the
    maximal marked ranges ``(first byte, end)`` of the UTF-8 text, in order.
    Strings are judged on the input, the same text included, and never cross
    documents. A null text is empty; shorter texts have no marks. Rows with a
    null ``doc_id`` are left out; otherwise it must be unique.
    """
    columns = "text string, spans array<array<long>>"
    return map_marked(docs, length, lambda text, spans: (text, spans), columns).drop("rest")


def without_spans(text: bytes, spans: list[list[int]]) -> bytes:
    """The bytes outside the spans, joined."""
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def cut_repeated(docs: DataFrame, length: int = REPEATED_BYTES) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``; a character that is only partly marked goes too.

    Other columns stay as they are.
    """

    def finish(text: str, spans: list[list[int]]) -> tuple[str]:
        return (without_spans(text.encode(), spans).decode(errors="ignore") if spans else text,)

    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    cut = map_marked(docs, length, finish, "text string", *others)
    return cut.select(*(name if name in ("doc_id", "text") else F.col("rest")[name].alias(name) for name in docs.columns))


def repeated_document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats strings found elsewhere, and a checksum of what is left."""

    def finish(text: str, spans: list[list[int]]) -> tuple[int, int, int, str]:
        coded = text.encode()
        kept = hashlib.sha256(without_spans(coded, spans)).hexdigest()
        return len(coded), sum(end - first for first, end in spans), len(spans), kept

    columns = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return map_marked(read_texts(spark, data_dir), REPEATED_BYTES, finish, columns).drop("rest")
