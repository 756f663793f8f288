"""Token counts of whole texts under a byte-pair vocabulary, without producing the tokens.

Distinct pre-tokens of a batch lie in one flat array of symbols. In each step
every pre-token merges all places of its lowest-ranked pair at once, so the
number of array passes is the number of merges of the longest pre-token, not
of all of them. What is left at the end is counted.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.batches import CACHE_ENTRIES, id_and_text, map_rows, read_texts, words_between_spaces
from linkrank.session import ship_by_value

ship_by_value(__name__)

#: Longest text, in tokens, that fits the training context.
CONTEXT_TOKENS = 2048
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class MergeTable:
    """Merge rules of a word-end byte-pair vocabulary, as sorted arrays."""

    def __init__(self, definition: str) -> None:
        import regex

        tokenizer = json.loads(definition)
        model, vocab = tokenizer["model"], tokenizer["model"]["vocab"]
        end = model["end_of_word_suffix"]
        self.inner = np.array([vocab[letter] for letter in byte_letters()], np.int64)
        self.last = np.array([vocab[letter + end] for letter in byte_letters()], np.int64)
        self.width = len(vocab)
        pairs = np.array([vocab[a] * self.width + vocab[b] for a, b in model["merges"]], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in model["merges"]], np.int64)
        pattern = next(p["pattern"]["Regex"] for p in tokenizer["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern).findall
        special = [regex.escape(token["content"]) for token in tokenizer["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_RANK)

    def symbols_left(self, words: list[bytes]) -> np.ndarray:
        """Number of symbols of each non-empty pre-token after all merges."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.frombuffer(b"".join(words), np.uint8)
        symbols, owner = self.inner[flat], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[flat[ends]]
        counts = lengths.copy()
        while len(symbols) > 1:
            ranks = np.where(owner[:-1] == owner[1:], self.pair_ranks(symbols[:-1], symbols[1:]), NO_RANK)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(np.r_[ranks, NO_RANK], first)
            sizes = np.diff(np.r_[first, len(owner)])
            best = np.repeat(lowest, sizes)
            hit = (ranks == best[:-1]) & (ranks != NO_RANK)
            # Of overlapping places, such as in "aaa", every other one merges, from the left.
            place = np.arange(len(hit))
            run_start = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], place, 0))
            at = np.flatnonzero(hit & ((place - run_start) % 2 == 0))
            symbols[at] = self.merged[ranks[at]]
            keep = best != NO_RANK
            keep[at + 1] = False
            counts -= np.bincount(owner[at], minlength=len(counts))
            symbols, owner = symbols[keep], owner[keep]
        return counts


class WordCounts(dict):
    """Tokens of each stretch between spaces, worked out for a whole batch of new ones at once."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.table = MergeTable(definition)

    def learn(self, words: set[str]) -> None:
        if len(self) > CACHE_ENTRIES:
            self.clear()
        new = words.difference(self)
        known: dict[bytes, int] = {}
        split = []
        for word in new:
            parts, specials = [word], 0
            if self.table.special:
                parts = self.table.special.split(word)
                specials = len(parts) - 1
            pieces = []
            for part in parts:
                # Lower-casing goes letter by letter, so a capital sigma ignores its place in the word.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                pieces += [known.setdefault(piece.encode(), len(known)) for piece in self.table.pieces(plain)]
            split.append((word, specials, pieces))
        counts = self.table.symbols_left(list(known)).tolist() if known else []
        for word, specials, pieces in split:
            self[word] = specials + sum(counts[piece] for piece in pieces)


def count_tokens(docs: DataFrame, definition: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Size of every text in bytes and tokens.

    ``definition`` is the JSON text of a tokenizer with word-end symbols that
    drops white space. Added tokens written out in a text count as one each.
    Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row per input row,
    repeated rows included; a null or empty text has no bytes and no tokens.
    """

    def start():
        cache = WordCounts(definition)

        def work(ids: list[int], texts: list[str]) -> Iterator[tuple]:
            split = [words_between_spaces(text) for text in texts]
            cache.learn(set().union(*split))
            for doc_id, text, words in zip(ids, texts, split):
                tokens = sum(map(cache.__getitem__, words))
                yield doc_id, len(text.encode()), tokens, tokens > limit

        return work

    return map_rows(id_and_text(docs), start, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """JSON text of a tokenizer file; ``folder`` defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the training context."""
    return count_tokens(read_texts(spark, data_dir), tokenizer_definition("word_bpe_49k.json"))
