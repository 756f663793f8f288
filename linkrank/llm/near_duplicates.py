"""Groups of near-duplicate documents: minhash tables, links confirmed on full shingle sets, components.

Two small collections of hashes are computed for each shingle set, each from a
few minhashes. A table key joins one hash of either collection, so ``n`` hashes
a side give ``n * n`` tables. Sets that meet in a table are compared with that
table's least member and with their neighbours in the order of further
minhashes, which ties most groups together in few comparisons. Where a table
entry still holds several groups, its sets are compared across groups if their
rarest shingles leave room for enough common ones. That rules out no similar
pair, but nearly all pairs that only share a template. Equal sets count as one
throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.batches import map_rows, read_texts
from linkrank.llm.components import connected_components
from linkrank.llm.tables import rows_of, written
from linkrank.session import ship_by_value

ship_by_value(__name__)

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: Hashes in each collection, and minhashes that each of them is made of.
SIDE, DEPTH = 8, 2
MINHASHES = 2 * SIDE * DEPTH
#: Word hashes that a task remembers; joins need the memory more.
KNOWN_WORDS = 80_000
#: Further minhashes that order the members of a table entry.
ORDERING = 4
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(7).integers(0, 1 << 63, MINHASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Shingler:
    """Shingle sets of texts as sorted 64-bit hashes."""

    def __init__(self, words: int) -> None:
        self.words, self.known = words, {}

    def __call__(self, text: str | None) -> np.ndarray:
        """Hashes of all runs of words, ASCII letters lower-cased; of the whole text if it has fewer words."""
        import xxhash

        words, known = (text or "").encode().lower().split(), self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(self.words, len(words))
        if not size:
            return hashes
        runs = np.full(len(words) - size + 1, size, np.uint64)
        for at in range(size):
            runs = runs * MIX + hashes[at : at + len(runs)]
        return np.unique(mixed(runs))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minhashes of a set that isn't empty."""
    return (shingles[None, :] * FACTORS[:, None]).min(1)


def table_keys() -> Column:
    """One key for each pair of a hash from the first and one from the second collection."""
    hashes = [
        F.xxhash64(*(F.col("minhashes")[at] for at in range(DEPTH * i, DEPTH * (i + 1)))) for i in range(2 * SIDE)
    ]
    pairs = [(one, other) for one in hashes[:SIDE] for other in hashes[SIDE:]]
    return F.array(*(F.xxhash64(F.lit(table), *pair) for table, pair in enumerate(pairs)))


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, minhashes``: size, strong hash and minhashes of each document's set."""

    def start():
        import xxhash

        shingler = Shingler(words)

        def work(ids: list[int], texts: list[str | None]) -> Iterator[tuple]:
            for doc_id, text in zip(ids, texts):
                found = shingler(text)
                minhashes = signature(found).view(np.int64) if len(found) else []
                yield doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), minhashes

        return work

    schema = "doc_id long, n_shingles long, set_id binary, minhashes array<long>"
    return map_rows(docs, start, schema)


def neighbours(members: DataFrame) -> DataFrame:
    """``a, b``: sets next to each other within a table entry, in the order of further minhashes.

    The order spans all tasks, so a large entry is spread over them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((2, 0), np.int64)
        for batch in batches:
            key, node = (np.r_[old, column.to_numpy()] for old, column in zip(last, batch.columns))
            same = key[1:] == key[:-1]
            yield pa.RecordBatch.from_arrays([pa.array(node[:-1][same]), pa.array(node[1:][same])], names=["a", "b"])
            last = np.stack([key[-1:], node[-1:]])

    order = ["key", *(f"order{i}" for i in range(ORDERING)), "node"]
    placed = members.repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.select("key", "node").mapInArrow(run, "a long, b long")


def full_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node, shingles``: the sorted hashes of each document named in ``nodes``, as bytes."""

    def start():
        shingler = Shingler(words)
        return lambda ids, texts: ((i, shingler(text).tobytes()) for i, text in zip(ids, texts))

    chosen = rows_of(docs, nodes.select(F.col("node").alias("doc_id")).distinct())
    return map_rows(chosen.select("doc_id", "text"), start, "node long, shingles binary")


def single_shingles(sets: DataFrame) -> DataFrame:
    """``node, component, size, shingle``: a row for each shingle of ``node, component, shingles``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["node", "component", "size", "shingle"]
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                node, component, shingles = batch.slice(at, 64).columns
                held = shingles.to_pylist()
                size = np.array([len(one) // 8 for one in held])
                rows = [np.repeat(column, size) for column in (node.to_numpy(), component.to_numpy(), size)]
                rows.append(np.frombuffer(b"".join(held), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in rows], names=names)

    chosen = sets.select("node", "component", "shingles")
    return chosen.mapInArrow(run, "node long, component long, size long, shingle long")


def pairs_across_groups(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: all pairs that can be similar among the sets of entries that hold several groups.

    Shingles are put in one order, rarest first. Similar sets have a first common
    shingle in it, and at least as many shingles from there on as they must
    share. So the smaller set is only looked up by its first few shingles, and
    the larger one by somewhat more. Sets of the same group aren't paired again:
    those of the largest group under a shingle only meet the others.
    """
    named = members.select("key", "node").join(groups, "node", "left")
    named = named.select("key", "node", F.coalesce("component", "node").alias("component"))
    several = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    nodes = named.join(several.select("key"), "key").select("node", "component").distinct()
    single = written(single_shingles(sets.join(nodes, "node")), "shingles")
    # A shingle that only one set has comes before all others and pairs nothing.
    times = single.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    order = Window.partitionBy("node").orderBy(F.desc("times"), F.desc("shingle"))
    placed = single.join(times, "shingle").withColumn("left", F.row_number().over(order))
    first = written(placed.where(F.col("left") * 100 >= F.col("size") * percent).drop("times"), "first-shingles")
    of_group = first.groupBy("shingle", "component").agg(F.count("*").alias("sets"))
    largest = of_group.groupBy("shingle").agg(
        F.max(F.struct("sets", "component"))["component"].alias("largest"), F.count("*").alias("groups")
    )
    first = first.join(largest.where("groups > 1").drop("groups"), "shingle")
    in_largest = F.col("component") == F.col("largest")
    columns = ["node", "component", "size", "left"]
    smaller = first.where(F.col("left") * (100 + percent) >= F.col("size") * 2 * percent).select(
        "shingle", in_largest.cast("int").alias("meets"), *(F.col(name).alias(f"{name}_a") for name in columns)
    )
    larger = first.select(
        "shingle",
        F.explode(F.when(in_largest, F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))).alias("meets"),
        *(F.col(name).alias(f"{name}_b") for name in columns),
    )
    met = smaller.join(larger, ["shingle", "meets"]).where(
        (F.col("component_a") != F.col("component_b"))
        & (F.struct("size_a", "node_a") < F.struct(F.col("size_b").alias("size_a"), F.col("node_b").alias("node_a")))
        & (F.least("left_a", "left_b") * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent)
    )
    return met.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs of documents whose full shingle sets are similar enough."""
    joined = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")

    def compare():
        def work(a, b, of_a, of_b) -> Iterator[tuple]:
            for one, other, x, y in zip(a, b, of_a, of_b):
                both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(both) - shared):
                    yield one, other

        return work

    return map_rows(joined.select("a", "b", "of_a", "of_b"), compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if their sets of ``words``-word shingles share at
    least ``percent`` of their union. ``component_id`` is the least ``doc_id``
    reachable over links, and that document is ``kept``. A document without
    words is linked with nothing. Rows with a null ``doc_id`` are left out, as
    they can't be named; a repeated ``doc_id`` gives a row each time.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    found = written(shingle_sets(docs, words), "shingle-sets")
    sets = found.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    leaders = found.join(sets, (found["set_id"] == sets["set_id"]) & (found["doc_id"] == sets["node"]))
    entries = leaders.select("node", F.posexplode(table_keys()).alias("table", "key"))
    shared = entries.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    ordering = [
        F.element_at("minhashes", (F.col("table") * 5 + 7 * i) % MINHASHES + 1).alias(f"order{i}") for i in range(ORDERING)
    ]
    # Minhashes join only the few entries that several sets share.
    members = entries.join(shared, "key").join(leaders.select("node", "minhashes"), "node")
    members = written(members.select("key", "node", "least", *ordering), "table-entries")
    pairs = members.select(F.col("least").alias("a"), F.col("node").alias("b")).union(neighbours(members))
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sizes = leaders.select("node", "n_shingles")
    close = (
        pairs.join(sizes.toDF("a", "size_a"), "a")
        .join(sizes.toDF("b", "size_b"), "b")
        .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
    )
    full = written(full_sets(docs, members, words), "sets")
    groups = connected_components(confirmed(written(close.select("a", "b"), "pairs"), full, percent))
    across = written(pairs_across_groups(members, groups, full, percent), "pairs")
    links = groups.toDF("a", "b").union(confirmed(across, full, percent))
    groups = connected_components(links).withColumnRenamed("node", "leader")
    named = sets.join(groups, F.col("node") == F.col("leader"), "left").select(
        "set_id", F.coalesce("component", "node").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return found.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on four-word shingles."""
    return near_duplicate_groups(read_texts(spark, data_dir), words=4)
