"""Packing of tokenised documents into fixed-length training sequences without padding.

A document's full windows become sequences of their own. The rests of many
documents are packed together: their lengths, in units of a 64th of a window,
form a histogram; all ways to fill a window with up to three lengths form a
matrix; and non-negative least squares says how often to use each. Rounded to
whole numbers, these combinations place most rests uncut. What remains is laid
end to end and cut at window borders.

Each task packs its own documents, so nothing is shuffled. Only the last
window of a task can be short. It is split into lengths that are powers of two,
which need no padding either.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.batches import id_and_text, kept_in_worker, read_texts, release_memory, words_between_spaces
from linkrank.llm.token_counts import tokenizer_definition
from linkrank.session import ship_by_value

ship_by_value(__name__)

SEQUENCE_TOKENS = 4096
#: Id written after each document.
END_OF_DOCUMENT = 2
#: Lengths that a window is divided into for the histogram.
UNITS = 64
#: Windows' worth of rests that are packed together; bounds a task's memory.
POOL_WINDOWS = 256
ID_BYTES = 4
#: Words whose ids a Python worker remembers. A session that also joins large tables should allow fewer.
KNOWN_WORDS = 2_000_000

PACKED = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True, slots=True)
class Piece:
    """Consecutive ids of one document, as little-endian unsigned 32-bit integers."""

    doc_id: int
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """Two pieces, the first of ``at`` ids."""
        head, tail = self.ids[: at * ID_BYTES], self.ids[at * ID_BYTES :]
        return (
            Piece(self.doc_id, self.start, head, self.doc_tokens),
            Piece(self.doc_id, self.start + at, tail, self.doc_tokens),
        )


class WordIds(dict):
    """Ids of each stretch between spaces, encoded in batches."""

    def __init__(self, definition: str, most: int) -> None:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.most = most
        self.tokenizer = Tokenizer.from_str(definition)

    def learn(self, words: set[str]) -> None:
        if len(self) > self.most:
            self.clear()
        # Not ``words.difference(self)``: for a subclass of dict that goes through all known words.
        new = [word for word in words if word not in self]
        for word, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self[word] = np.array(encoded.ids, "<u4").tobytes()


def window_fillings(units: int = UNITS) -> np.ndarray:
    """One column for each way to fill ``units`` with two or three lengths; rows are lengths."""
    columns = []
    for a in range(1, units // 2 + 1):
        for b in range(a, (units - a) // 2 + 1):
            columns.append((a, b, units - a - b))
        columns.append((a, units - a))
    matrix = np.zeros((units, len(columns)))
    for column, lengths in enumerate(columns):
        np.add.at(matrix[:, column], list(lengths), 1)
    return matrix


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """``x >= 0`` with the least ``|matrix @ x - target|``, by the active-set method."""
    x, active = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(target).max(initial=0)))
    for _ in range(3 * matrix.shape[1]):
        gradient = np.where(active, -np.inf, matrix.T @ (target - matrix @ x))
        best = int(np.argmax(gradient))
        if gradient[best] <= tolerance:
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(matrix[:, active], target, rcond=None)[0]
            low = active & (trial <= tolerance)
            if not low.any():
                x = trial
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x = x + step * (trial - x)
            active &= x > tolerance
            x[~active] = 0
    return x


class Packer:
    """Packs pieces shorter than a window; ``add`` and ``finish`` yield whole sequences."""

    def __init__(self, window: int) -> None:
        self.window, self.unit = window, window // UNITS
        self.fillings = window_fillings()
        self.pool: list[Piece] = []
        self.waiting = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        self.pool.append(piece)
        self.waiting += len(piece)
        if self.waiting >= POOL_WINDOWS * self.window:
            yield from self._pack()

    def _pack(self) -> Iterator[list[Piece]]:
        """Empty the pool but for less than one window."""
        bins: list[deque[Piece]] = [deque() for _ in range(UNITS)]
        for piece in self.pool:
            bins[len(piece) // self.unit].append(piece)
        histogram = np.array([0, *map(len, bins[1:])], float)
        times = nonnegative_least_squares(self.fillings, histogram)
        rest: list[Piece] = []
        for column in np.argsort(-times, kind="stable"):
            lengths = np.repeat(np.arange(UNITS), self.fillings[:, column].astype(int)).tolist()
            for _ in range(round(times[column])):
                if any(len(bins[length]) < lengths.count(length) for length in lengths):
                    break
                # Lengths were rounded down, so the window is full and its last piece may stick out.
                sequence = [bins[length].popleft() for length in lengths]
                over = sum(map(len, sequence)) - self.window
                if over:
                    sequence[-1], outside = sequence[-1].cut(len(sequence[-1]) - over)
                    rest.append(outside)
                yield sequence
        rest += [piece for group in bins for piece in group]
        yield from self._lay_out(rest)

    def _lay_out(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Fill windows in the given order, cutting at their borders; keep what doesn't fill one."""
        sequence: list[Piece] = []
        free = self.window
        for piece in pieces:
            if len(piece) >= free:
                head, piece = piece.cut(free)
                yield [*sequence, head]
                sequence, free = [], self.window
            if len(piece):
                sequence.append(piece)
                free -= len(piece)
        self.pool, self.waiting = sequence, self.window - free

    def finish(self) -> Iterator[list[Piece]]:
        yield from self._pack()
        left, self.pool = deque(self.pool), []
        while left:
            size = 1 << (sum(map(len, left)).bit_length() - 1)
            sequence = []
            while size:
                piece = left.popleft()
                if len(piece) > size:
                    piece, after = piece.cut(size)
                    left.appendleft(after)
                sequence.append(piece)
                size -= len(piece)
            yield sequence


def pack_documents(
    docs: DataFrame,
    definition: str,
    window: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    known_words: int = KNOWN_WORDS,
) -> DataFrame:
    """Tokenise whole texts and pack them into sequences of ``window`` ids, a power of two of at least 64.

    Every document is its ids followed by ``end_id``; null and empty texts are
    ``end_id`` alone. Returns one row per piece: ``doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset, ids``. Each id of each row of
    ``docs`` lies in exactly one piece. Repeated rows are packed each time.
    ``sequence_id`` is unique, not gapless; it depends on how the input is split.
    """
    if window < UNITS or window & (window - 1):
        raise ValueError(f"window must be a power of two of at least {UNITS}")

    crc = zlib.crc32(definition.encode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        packer = Packer(window)
        cache = kept_in_worker(("word ids", crc), lambda: WordIds(definition, known_words))
        numbers = iter(range(TaskContext.get().partitionId() << 33, 1 << 63))
        end = np.array([end_id], "<u4").tobytes()

        def sequences() -> Iterator[list[Piece]]:
            for batch in batches:
                # Words take several times the memory of their text, so few texts are split at once.
                for at in range(0, batch.num_rows, 64):
                    ids, texts = (column.to_pylist() for column in batch.slice(at, 64).columns)
                    split = [words_between_spaces(text) for text in texts]
                    cache.learn(set().union(*split))
                    for doc_id, words in zip(ids, split):
                        found = b"".join(map(cache.__getitem__, words)) + end
                        piece = Piece(doc_id, 0, found, len(found) // ID_BYTES)
                        while len(piece) >= window:
                            full, piece = piece.cut(window)
                            yield [full]
                        if len(piece):
                            yield from packer.add(piece)
            yield from packer.finish()

        def rows() -> Iterator[tuple]:
            for number, sequence in zip(numbers, sequences()):
                offset = 0
                for piece in sequence:
                    size, check = len(piece), zlib.crc32(piece.ids)
                    yield piece.doc_id, piece.start, size, check, piece.doc_tokens, number, offset, piece.ids
                    offset += size

        made = rows()
        while some := list(islice(made, 256)):
            *columns, ids = zip(*some)
            arrays = [*(pa.array(column, pa.int64()) for column in columns), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=[field.split()[0] for field in PACKED.split(", ")])

    return id_and_text(docs).mapInArrow(run, PACKED)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each part of each document lies in the training sequences, with a checksum of its ids."""
    return pack_documents(read_texts(spark, data_dir), tokenizer_definition("word_bpe_49k.json")).drop("ids")
