"""Two tokenizers' tokens of the same texts laid side by side, and how often their tokens meet in the whole corpus.

Both tokenizers start anew at a space that follows anything but white space, so
texts are aligned stretch by stretch and each distinct stretch only once per
task. A first pass counts the pairs of tokens whose bytes overlap. All distinct
pairs get a minimal perfect hash; every pair's count then has its place in dense
vectors, which are summed in a tree. A second pass aligns the documents again
and looks the counts up, checking the key that is stored at each place.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.batches import id_and_text, map_rows, read_texts
from linkrank.llm.tables import written
from linkrank.session import ship_by_value

ship_by_value(__name__)

#: Stretches that a task remembers before it starts anew.
KNOWN_STRETCHES = 400_000
#: Pairs in one part of the hash; each part is built by one task.
PART_KEYS = 1 << 18
#: Pairs whose counts are held in memory at once, 16 bytes each. More of them take further passes over the texts.
TABLE_KEYS = 1 << 23
#: Vectors that one task of the tree adds up.
FAN_IN = 16
#: How the byte-level vocabulary's pre-tokens are cut.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

run_of_space = re.compile(r"\s ").search
at_stretches = re.compile(r"(?<=\S) ").split


class PairHash:
    """Minimal perfect hash of distinct keys.

    On each level, keys that fall on a place alone set its bit; the others go on
    to the next level. A key's number is the count of bits set before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray) -> None:
        self.sizes, self.bits = sizes, bits
        self.before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)

    @classmethod
    def of(cls, keys: np.ndarray) -> PairHash:
        sizes, bits = [], [np.zeros(0, np.uint64)]
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            place = cls.places(keys, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            bits.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[place]]
        return cls(sizes, np.concatenate(bits))

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 or any number for what isn't a key."""
        found, open_, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            place = start + self.places(keys[open_], level, size)
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = (self.before[place >> 6] + lower)[hit]
            open_, start = open_[~hit], start + size
        return found


class Aligner:
    """Alignments of stretches of text, remembered in flat arrays."""

    def __init__(self, ranks: str, model: bytes) -> None:
        import sentencepiece
        import tiktoken

        tokens = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a = [token for token, _ in sorted(tokens.items(), key=lambda item: item[1])]
        pieces = map(self.b.id_to_piece, range(len(self.b)))
        self.bytes_b = [
            bytes.fromhex(piece[3:5]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.width = len(self.bytes_b)
        #: A letter goes ahead of what B encodes, as B adds no space to an empty text.
        self.lead = len(self.b.encode("a"))
        self.sizes_a, self.sizes_b = (np.array(list(map(len, t)), np.int64) for t in (self.bytes_a, self.bytes_b))
        ids = np.arange(max(len(self.bytes_a), self.width))
        self.digits = ids.astype("S").view(np.uint8).reshape(len(ids), -1)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        #: Per stretch: tokens of either side, groups, links, and whether the tokens don't spell it.
        self.figures = np.zeros((0, 5), np.int64)
        self.pairs = np.zeros(0, np.int64)

    def stretches(self, text: str) -> list[str]:
        return at_stretches(text) if text[:1] == " " or run_of_space(text) else text.split(" ")

    def learn(self, stretches: set[str]) -> None:
        """Align what isn't known yet; one call to each tokenizer covers many stretches."""
        if len(self.known) > KNOWN_STRETCHES:
            self.forget()
        new = stretches.difference(self.known)
        # White space at the end of a text would join the next stretch.
        open_ended = [one for one in new if not one or one[-1].isspace()]
        found = [self.align(chunk) for chunk in ([list(new.difference(open_ended))] + [[one] for one in open_ended]) if chunk]
        for names, groups, _, _ in (row for rows in found for row in rows):
            self.known.update(zip(names, range(len(self.groups), len(self.groups) + len(names))))
            self.groups += groups
        self.figures = np.concatenate([self.figures, *(figures for rows in found for _, _, figures, _ in rows)])
        self.pairs = np.concatenate([self.pairs, *(pairs for rows in found for _, _, _, pairs in rows)])

    def align(self, stretches: list[str]) -> list[tuple[list[str], list[str], np.ndarray, np.ndarray]]:
        """``stretches, groups, figures, pairs`` for all, in parts."""
        coded = [f" {one}".encode() for one in stretches]
        whole = b"".join(coded)
        a = self.a.encode_ordinary(whole.decode())
        spaced = [f"a{b''.join(coded[at : at + 256]).decode()}" for at in range(0, len(coded), 256)]
        b = [token for part in self.b.encode(spaced, num_threads=1) for token in part[self.lead :]]
        if not b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == whole:
            if len(stretches) > 1:
                half = len(stretches) // 2
                return self.align(stretches[:half]) + self.align(stretches[half:])
            return [(stretches, [""], np.array([[0, 0, 0, 0, 1]]), np.zeros(0, np.int64))]
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        ends = np.zeros(len(whole) + 1, np.uint8)
        ends[np.cumsum(self.sizes_a[a])] = 1
        ends[np.cumsum(self.sizes_b[b])] |= 2
        # Between two neighbouring ends lies exactly one link.
        at = np.flatnonzero(ends)
        ends_a, ends_b, ends_both = ends[at] & 1 == 1, ends[at] & 2 == 2, ends[at] == 3
        links = a[np.cumsum(ends_a) - ends_a] * self.width + b[np.cumsum(ends_b) - ends_b]
        owner = np.searchsorted(np.cumsum(list(map(len, coded))), at)
        figures = [np.bincount(owner[which], minlength=len(stretches)) for which in (ends_a, ends_b, ends_both)]
        figures += [np.bincount(owner, minlength=len(stretches)), np.zeros(len(stretches), np.int64)]
        # Written out, a group's tokens of A come first, then those of B.
        group = np.cumsum(ends_both) - ends_both
        sizes = [np.cumsum(np.bincount(group[which])) for which in (ends_a, ends_b)]
        place_a = np.arange(len(a)) + np.r_[0, sizes[1]][group[ends_a]]
        place_b = np.arange(len(b)) + sizes[0][group[ends_b]]
        width = self.digits.shape[1]
        text = np.zeros((len(a) + len(b), width + 1), np.uint8)
        for place, ids, closes, mark in ((place_a, a, ends_both[ends_a], b"|"), (place_b, b, ends_both[ends_b], b";")):
            text[place, :width] = self.digits[ids]
            text[place, width] = np.where(closes, mark[0], b","[0])
        cuts = np.r_[0, np.cumsum((text > 0).sum(1))][np.r_[0, np.cumsum(figures[0] + figures[1])]].tolist()
        shown = text.tobytes().translate(None, b"\0").decode()
        return [(stretches, [shown[i:j] for i, j in zip(cuts, cuts[1:])], np.stack(figures, 1), links)]

    def numbers(self, texts: list[str]) -> Iterator[np.ndarray | None]:
        """The numbers of each text's stretches; none for a text that is empty or that its tokens don't spell."""
        split = [self.stretches(text) for text in texts]
        self.learn(set().union(*split))
        for text, stretches in zip(texts, split):
            found = np.fromiter(map(self.known.__getitem__, stretches), np.int64, len(stretches))
            yield found if text and not self.figures[found, 4].any() else None


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def pair_counts(docs: DataFrame, make: Callable[[], Aligner]) -> DataFrame:
    """``pair, n``: pairs of overlapping tokens and how often each task met them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, seen = make(), np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            times = np.pad(seen, (0, len(aligner.groups) - len(seen)))
            columns = summed(aligner.pairs, np.repeat(times, aligner.figures[:, 3]))
            used = columns[1] > 0
            return pa.RecordBatch.from_arrays([pa.array(column[used]) for column in columns], names=["pair", "n"])

        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                if len(aligner.known) > KNOWN_STRETCHES:
                    yield counted()
                    aligner.forget()
                    seen = np.zeros(0, np.int64)
                found = [one for one in aligner.numbers(batch.slice(at, 512)["text"].to_pylist()) if one is not None]
                if found:
                    times = np.bincount(np.concatenate(found), minlength=len(aligner.groups))
                    seen = times + np.pad(seen, (0, len(times) - len(seen)))
        yield counted()

    return docs.select("text").mapInArrow(run, "pair long, n long")


def hash_parts(counted: DataFrame, parts: int) -> DataFrame:
    """``part, sizes, bits, keys``: the hash of each part's distinct pairs, and the pairs in the order of their numbers."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        keys = table["pair"].to_numpy()
        made = PairHash.of(keys)
        ordered = np.empty(len(keys), np.int64)
        ordered[made.numbers(keys)] = keys
        return pa.table({"part": [key[0].as_py()], "sizes": [made.sizes], "bits": [made.bits.tobytes()], "keys": [ordered.tobytes()]})

    distinct = counted.select("pair").distinct().withColumn("part", F.col("pair") % parts)
    return distinct.groupBy("part").applyInArrow(build, "part long, sizes array<long>, bits binary, keys binary")


def dense_counts(counted: DataFrame, hashes: dict[int, PairHash], sizes: dict[int, int], leaves: int) -> DataFrame:
    """``part, counts``: how often each pair occurs in all, in the order of the pairs' numbers, summed in a tree."""
    parts = max(hashes, default=0) + 1
    shared = counted.sparkSession.sparkContext.broadcast(hashes)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors: dict[int, np.ndarray] = {}
        for batch in batches:
            pairs, n = batch["pair"].to_numpy(), batch["n"].to_numpy()
            for part in np.unique(pairs % parts).tolist():
                own = pairs % parts == part
                vector = vectors.setdefault(part, np.zeros(sizes[part], np.int64))
                np.add.at(vector, shared.value[part].numbers(pairs[own]), n[own])
        for part, vector in vectors.items():
            yield pa.RecordBatch.from_pydict({"part": [part], "counts": [vector.tobytes()]})

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = reduce(np.add, (np.frombuffer(one, np.int64) for one in table["counts"].to_pylist()))
        return pa.table({"part": [key[0].as_py()], "node": [key[1].as_py()], "counts": [total.tobytes()]})

    # A leaf of the tree takes so many rows that its vectors are no larger than them.
    tree = counted.coalesce(leaves).mapInArrow(fill, "part long, counts binary")
    tree = tree.select("part", F.spark_partition_id().alias("node"), "counts")
    while leaves > 1:
        leaves = -(-leaves // FAN_IN)
        tree = tree.withColumn("node", F.floor(F.col("node") / FAN_IN).cast("long"))
        tree = tree.groupBy("part", "node").applyInArrow(add, "part long, node long, counts binary")
    return tree.select("part", "counts")


class PairTable:
    """Counts of some parts' pairs, and whether each is the highest of its token of B."""

    def __init__(self, parts: int, rows: list, highest: np.ndarray) -> None:
        self.parts, self.held = parts, {}
        for row in rows:
            keys, counts = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["counts"], np.int64)
            best = counts == highest[keys % len(highest)]
            self.held[row["part"]] = PairHash(row["sizes"], np.frombuffer(row["bits"], np.uint64)), keys, counts, best

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``best, count`` of each pair; 0 for pairs of other parts."""
        best, count = np.zeros((2, len(pairs)), np.int64)
        for part, (hashed, keys, counts, highest) in self.held.items():
            own = np.flatnonzero(pairs % self.parts == part)
            at = hashed.numbers(pairs[own])
            right = keys[at] == pairs[own]
            best[own[right]], count[own[right]] = highest[at[right]], counts[at[right]]
        return best, count


def highest_counts(table: DataFrame, width: int) -> np.ndarray:
    """The highest count of any pair with each token of B: one number a token of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        highest = np.zeros(width, np.int64)
        for batch in batches:
            for keys, counts in zip(batch["keys"].to_pylist(), batch["counts"].to_pylist()):
                np.maximum.at(highest, np.frombuffer(keys, np.int64) % width, np.frombuffer(counts, np.int64))
        used = np.flatnonzero(highest)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(highest[used])], names=["b", "n"])

    highest = np.zeros(width, np.int64)
    for row in table.select("keys", "counts").mapInArrow(run, "b long, n long").groupBy("b").agg(F.max("n").alias("n")).collect():
        highest[row["b"]] = row["n"]
    return highest


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def align_tokens(docs: DataFrame, ranks: str, model: bytes) -> DataFrame:
    """Both tokenizers' tokens of every text, cut into groups where tokens of both end.

    ``ranks`` is the text of a byte-level vocabulary's rank file (A), which sees
    a space before each text; ``model`` is a piece model with byte fallback that
    adds this space itself (B). Returns one row per input row, repeated rows
    included: ``doc_id``, tokens of A and B, groups, links (pairs of tokens that
    share bytes), links whose pair is the most frequent one of its token of B,
    the sum of the links' corpus-wide counts, and ``groups`` as text:
    ``a1,a2|b1;a3|b2,b3``. A text that is null, empty or not spelt by either
    side's tokens has no tokens: zeros and an empty ``groups``.
    """
    docs = id_and_text(docs)

    def make() -> Aligner:
        return Aligner(ranks, model)

    counted = written(pair_counts(docs, make), "pair-counts")
    size = counted.agg(F.count("*"), F.approx_count_distinct("pair")).first()
    parts = size[1] // PART_KEYS + 1
    hashes = written(hash_parts(counted, parts), "pair-hashes")
    known = hashes.select("part", "sizes", "bits", (F.length("keys") / 8).cast("long").alias("n")).collect()
    made = {row["part"]: PairHash(row["sizes"], np.frombuffer(row["bits"], np.uint64)) for row in known}
    counts = dense_counts(counted, made, {row["part"]: row["n"] for row in known}, size[0] // (4 * size[1] + 1) + 1)
    table = written(hashes.join(counts, "part"), "pair-table")
    highest = highest_counts(table, make().width)

    def look_up(docs: DataFrame, first: int, last: int) -> DataFrame:
        rows = table.where(F.col("part").between(first, last)).collect()
        shared = docs.sparkSession.sparkContext.broadcast(PairTable(parts, rows, highest))

        def start():
            aligner, values = make(), np.zeros((0, 2), np.int64)

            def work(ids: list[int], texts: list[str], *names: list) -> Iterator[tuple]:
                nonlocal values
                found = list(aligner.numbers(texts))
                if len(values) > len(aligner.groups):
                    values = values[:0]
                new = aligner.figures[len(values) :, 3]
                pairs = aligner.pairs[len(aligner.pairs) - new.sum() :]
                owner = np.repeat(np.arange(len(new)), new)
                sums = [np.bincount(owner, one, len(new)).astype(np.int64) for one in shared.value.look_up(pairs)]
                values = np.concatenate([values, np.stack(sums, 1)])
                for at, stretches in enumerate(found):
                    key = [column[at] for column in names]
                    if stretches is None:
                        yield ids[at], 0, 0, 0, 0, 0, 0, "", *key
                    else:
                        groups = "".join(map(aligner.groups.__getitem__, stretches.tolist()))
                        figures = aligner.figures[stretches, :4].sum(0).tolist() + values[stretches].sum(0).tolist()
                        yield ids[at], *figures, groups[:-1], *key

            return work

        return map_rows(docs, start, ALIGNED + (", row long" if "row" in docs.columns else ""))

    step = max(TABLE_KEYS // PART_KEYS, 1)
    if parts <= step:
        return look_up(docs, 0, parts)
    # Rows are numbered once and for all, as documents may repeat.
    docs = written(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    passes = reduce(DataFrame.union, (look_up(docs, first, first + step - 1) for first in range(0, parts, step)))
    names = [field.split()[0] for field in ALIGNED.split(", ")]
    merged = [(F.sum if name in ("n_best", "count_sum") else F.max)(name).alias(name) for name in names]
    return passes.groupBy("row").agg(*merged).drop("row")


def aligned_documents(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every document's alignment of a byte-level and a piece vocabulary, with a digest of its groups."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), encoding="ascii") as ranks:
        with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
            aligned = align_tokens(read_texts(spark, data_dir), ranks.read(), model.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
