"""Quality scores of documents from learned word and subword vectors.

Each word and each of its character n-grams has a vector, found by hash. A
document is the mean of all of them, followed by a softmax layer. Since scoring
is linear up to the softmax, the trained vectors shrink to one number per hash,
and a word that was seen before costs one lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.batches import CACHE_ENTRIES, id_and_text, map_rows, read_texts
from linkrank.llm.tables import bucket, sample_of_texts
from linkrank.session import ship_by_value, table_path

ship_by_value(__name__)

#: Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 6000
#: Score from which a document counts as good.
GOOD_SCORE = 0.3
FOLDS = 5
HASHES = 1 << 17
DIMENSIONS = 8
NGRAMS = (3, 4)
EPOCHS = 12
BATCH = 32
RATE = 0.3
MIX = np.uint64(0x9E3779B97F4A7C15)


def subword_hashes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and its character n-grams, and the word that each belongs to."""
    flat = np.frombuffer(b"".join(b"<%b>" % word for word in words), np.uint8).astype(np.uint64) + np.uint64(1)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(words)), sizes)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(sizes.max()), MIX))
        hashes = [np.add.reduceat(flat * powers[np.arange(len(flat)) - starts[owner]], starts)]
        owners = [np.arange(len(words))]
        for n in NGRAMS:
            gram = np.zeros(max(0, len(flat) - n + 1), np.uint64)
            for at in range(n):
                gram = gram * MIX + flat[at : len(flat) - n + 1 + at]
            inside = owner[: len(gram)] == owner[n - 1 :]
            hashes.append(gram[inside] * MIX + np.uint64(n))
            owners.append(owner[: len(gram)][inside])
        mixed = np.concatenate(hashes)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX
    return (mixed >> np.uint64(64 - 17)).astype(np.int64), np.concatenate(owners)


@dataclass(frozen=True)
class Classifier:
    """``weights``: what each hash adds to the log-odds of a good document, before the mean is taken."""

    weights: np.ndarray
    bias: float

    def word_sums(self, words: list[bytes]) -> list[complex]:
        """For each word the sum of its weights and, as imaginary part, their number."""
        hashes, owner = subword_hashes(words)
        sums = np.bincount(owner, self.weights[hashes], len(words)) + 1j * np.bincount(owner, minlength=len(words))
        return sums.tolist()

    def score(self, total: complex) -> float:
        return float(1 / (1 + np.exp(-np.clip(total.real / max(total.imag, 1) + self.bias, -30, 30))))


def fit(examples: list[tuple[str, int]], seed: int = 1) -> Classifier:
    """Stochastic gradient descent on the mean vectors of labelled texts.

    Without examples of both labels every document scores the labels' share
    (a half if there are none).
    """
    labels = np.array([label == 1 for _, label in examples], float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    if len(set(labels.tolist())) < 2:
        return Classifier(np.zeros(HASHES), float(np.log(share / (1 - share))))
    features = []
    for text, _ in examples:
        words, counts = np.unique(np.array(text.encode().split() or [b""], object), return_counts=True)
        hashes, owner = subword_hashes(words.tolist())
        weight = np.bincount(hashes, counts[owner], HASHES)
        used = np.flatnonzero(weight)
        features.append((used, (weight[used] / weight.sum()).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (HASHES, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((DIMENSIONS, 2), np.float32)
    bias = np.log(np.array([1 - share, share], np.float32))
    steps, done = EPOCHS * -(-len(examples) // BATCH), 0
    for _ in range(EPOCHS):
        order = random.permutation(len(examples))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            rate, done = RATE * (1 - done / steps), done + 1
            used = np.concatenate([features[i][0] for i in chosen])
            part = np.concatenate([features[i][1] for i in chosen])[:, None]
            starts = np.cumsum([0, *(len(features[i][0]) for i in chosen[:-1])])
            means = np.add.reduceat(vectors[used] * part, starts)
            logits = means @ output + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen].astype(int)] -= 1
            back = np.repeat(error @ output.T, np.diff(np.r_[starts, len(used)]), axis=0)
            output -= rate * means.T @ error
            bias -= rate * error.mean(0)
            # A hash is a small part of a mean, so its vector needs longer steps than the output layer.
            np.add.at(vectors, used, -rate * 50 * part * back)
    return Classifier((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def score_texts(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id, score`` of every row; a null or wordless text scores what the bias alone says."""
    def start():
        known: dict[bytes, complex] = {}

        def work(ids: list[int], texts: list[str]) -> Iterator[tuple]:
            split = [text.encode().split() for text in texts]
            if len(known) > CACHE_ENTRIES:
                known.clear()
            if new := [word for word in set().union(*split) if word not in known]:
                known.update(zip(new, model.word_sums(new)))
            for doc_id, words in zip(ids, split):
                yield doc_id, model.score(sum(map(known.__getitem__, words), 0j))

        return work

    return map_rows(id_and_text(docs), start, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fold."""
    docs = read_texts(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels")).where("quality IN (0, 1)")
    learned = labels.where(bucket("doc_id", FOLDS) != 0)
    model = fit(sample_of_texts(learned, docs, "quality", TRAINING_ROWS))
    return score_texts(docs, model).select(
        "doc_id",
        (bucket("doc_id", FOLDS) == 0).alias("held_out"),
        "score",
        F.when(F.col("score") >= GOOD_SCORE, 1).otherwise(0).alias("predicted"),
    )
