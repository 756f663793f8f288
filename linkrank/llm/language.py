"""Language of documents from a small convolutional network over bytes.

Filters of several widths slide over embedded bytes; each keeps its largest
response within a window, and a softmax layer turns these into languages. Whole
texts are cut into windows of fixed length, which are scored in batches and
averaged by their number of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.batches import map_rows
from linkrank.llm.tables import bucket, sample_of_texts
from linkrank.session import ship_by_value, table_path

ship_by_value(__name__)

#: Labelled documents that the network is fitted on, at most; all languages have an equal share.
TRAINING_ROWS = 3000
FOLDS, HELD_OUT = 3, 1
UNKNOWN = "und"
#: Share of labelled documents that may score below what counts as clean.
BELOW_CLEAN = 1e-4
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
DIMENSIONS = 6
STEPS = 1200
BATCH = 64
RATE = 0.01


def windows(text: bytes) -> np.ndarray:
    """Rows of ``WINDOW`` bytes; the last is filled up with zeros."""
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


@dataclass
class Network:
    """Byte embeddings, one filter matrix for all widths (narrow ones end in zeros), and the output layer."""

    languages: list[str]
    bytes_: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], random: np.random.Generator) -> Network:
        count = FILTERS * len(WIDTHS)
        scale = (DIMENSIONS * max(WIDTHS)) ** -0.5
        return cls(
            languages,
            random.normal(0, 1, (256, DIMENSIONS)).astype(np.float32),
            (random.normal(0, scale, (max(WIDTHS) * DIMENSIONS, count)) * cls.mask()).astype(np.float32),
            np.zeros(count, np.float32),
            np.zeros((count, len(languages)), np.float32),
            np.zeros(len(languages), np.float32),
        )

    @staticmethod
    def mask() -> np.ndarray:
        """1 where a filter of its width has a weight."""
        reach = np.repeat(np.arange(max(WIDTHS)), DIMENSIONS)[:, None]
        return reach < np.repeat(WIDTHS, FILTERS)[None, :]

    def patches(self, rows: np.ndarray) -> np.ndarray:
        """Embeddings of the bytes under the widest filter, at each place of each window."""
        embedded = self.bytes_[rows].reshape(len(rows), -1)
        places = WINDOW - max(WIDTHS) + 1
        view = np.lib.stride_tricks.sliding_window_view(embedded, max(WIDTHS) * DIMENSIONS, axis=1)
        return view[:, ::DIMENSIONS][:, :places]

    def pooled(self, patches: np.ndarray) -> np.ndarray:
        """Response of each filter at each place."""
        flat = np.ascontiguousarray(patches).reshape(-1, patches.shape[2])
        return (flat @ self.filters).reshape(*patches.shape[:2], -1)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Share of each language for each window."""
        best = self.pooled(self.patches(rows)).max(1)
        return softmax(np.maximum(best + self.shift, 0) @ self.output + self.bias)


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def fit(examples: list[tuple[str, str]], seed: int = 1) -> Network | None:
    """Train on windows drawn evenly over the languages; None without examples."""
    languages = sorted({language for _, language in examples})
    if not languages:
        return None
    by_language = [[text.encode() for text, language in examples if language == name and text] for name in languages]
    rows = [np.concatenate([windows(text) for text in texts or [b" "]]) for texts in by_language]
    random = np.random.default_rng(seed)
    net = Network.new(languages, random)
    weights = [net.bytes_, net.filters, net.shift, net.output, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        label = random.integers(0, len(languages), BATCH)
        chosen = np.stack([rows[k][random.integers(len(rows[k]))] for k in label])
        patches = net.patches(chosen)
        responses = net.pooled(patches)
        place = responses.argmax(1)
        best = np.take_along_axis(responses, place[:, None], 1)[:, 0] + net.shift
        hidden = np.maximum(best, 0)
        error = softmax(hidden @ net.output + net.bias)
        error[np.arange(BATCH), label] -= 1
        error /= BATCH
        back = (error @ net.output.T) * (best > 0)
        # Only the place of a filter's largest response passes its error on.
        under = patches[np.arange(BATCH)[:, None], place]
        to_bytes = np.einsum("nf,kf->nfk", back, net.filters).reshape(-1, DIMENSIONS)
        hit = chosen[np.arange(BATCH)[:, None, None], place[:, :, None] + np.arange(max(WIDTHS))].reshape(-1)
        embedding = np.stack([np.bincount(hit, to_bytes[:, d], 256) for d in range(DIMENSIONS)], 1)
        gradients = [
            embedding,
            np.einsum("nfk,nf->kf", under, back) * net.mask(),
            back.sum(0),
            hidden.T @ error,
            error.sum(0),
        ]
        for w, g, a, b in zip(weights, gradients, first, second):
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            rate = RATE * (1 - step / (STEPS + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            w -= rate * a / (np.sqrt(b) + 1e-8)
    return net


def identify(docs: DataFrame, net: Network | None) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row of ``docs``.

    ``score`` is the share of the named language, averaged over the whole text.
    A null text, or one without a letter, is ``und`` with a score of 0; so is
    every text if there was nothing to learn from.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long"), F.when(lettered, F.col("text")).alias("text"))

    def start():
        def work(ids: list[int], batch: list[str | None]) -> Iterator[tuple]:
            if net is None:
                yield from ((doc_id, UNKNOWN, 0.0) for doc_id in ids)
                return
            coded = [(text or "").encode() for text in batch]
            cut = [windows(text) for text in coded]
            rows = np.concatenate(cut)
            shares = np.concatenate([net.probabilities(rows[at : at + 64]) for at in range(0, len(rows), 64)])
            weight = np.concatenate(
                [np.minimum(len(text) - WINDOW * np.arange(len(own)), WINDOW) for text, own in zip(coded, cut)]
            )
            starts = np.cumsum([0, *map(len, cut[:-1])])
            total = np.maximum(np.add.reduceat(weight, starts), 1)[:, None]
            means = np.add.reduceat(shares * weight[:, None], starts) / total
            for doc_id, text, mean in zip(ids, batch, means):
                best = int(mean.argmax())
                named = text is not None
                yield doc_id, net.languages[best] if named else UNKNOWN, float(mean[best]) if named else 0.0

        return work

    return map_rows(texts, start, "doc_id long, lang_pred string, score double")


def learned_network(docs: DataFrame) -> Network | None:
    """Fit on documents whose language is known and whose fold isn't held out."""
    known = docs.where(F.col("lang").isNotNull() & (bucket("doc_id", FOLDS) != HELD_OUT))
    return fit(sample_of_texts(known, docs, "lang", TRAINING_ROWS, evenly=True))


def least_clean_score(docs: DataFrame, found: DataFrame) -> float:
    """The score that nearly all labelled documents of the held-out fold reach; 0 if there are none."""
    labelled = docs.where(F.col("lang").isNotNull() & (bucket("doc_id", FOLDS) == HELD_OUT)).select("doc_id").distinct()
    scores = found.where(F.col("lang_pred") != UNKNOWN).join(labelled, "doc_id")
    return scores.agg(F.percentile_approx("score", BELOW_CLEAN, 1_000_000)).first()[0] or 0.0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the known languages outside the held-out fold."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = identify(docs, learned_network(docs))
    return found.select("doc_id", (bucket("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score")
