"""Words that follow each other: typical pairs and phrase search over lines of text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.text import whitespace_tokens
from linkrank.session import stored

#: Hash values by which phrases are first told from other runs of words. Their table never has more rows, however many phrases there are.
PHRASE_SLOTS = 1 << 20


def lines_of_words(lines: DataFrame) -> DataFrame:
    """``source, line_no, words``: each line once, however often its file was loaded."""
    return lines.dropDuplicates(["source", "line_no"]).select("source", "line_no", whitespace_tokens(F.col("line")).alias("words"))


def runs_of_words(words: Column, size: int) -> Column:
    """All runs of ``size`` neighbouring words, overlapping ones included."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - (size - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.slice(words, at, size))


def typical_pairs(lines: DataFrame, least: int = 2, least_score: float = 10.83) -> DataFrame:
    """Neighbouring words that occur together more often than their own frequencies explain.

    ``score`` is the log-likelihood ratio of the pair's two-by-two table;
    ``expected`` is how often chance alone would bring the pair together.
    """
    words = lines_of_words(lines).select(F.explode(runs_of_words(F.col("words"), 2)).alias("pair"))
    pairs = words.groupBy(F.col("pair")[0].alias("first_word"), F.col("pair")[1].alias("second_word")).agg(F.count("*").alias("a"))
    pairs = stored(pairs, "word-pairs")
    total = float(pairs.agg(F.sum("a")).first()[0] or 1)
    firsts, seconds = (pairs.groupBy(word).agg(F.sum("a").alias(name)) for word, name in (("first_word", "b"), ("second_word", "c")))
    joined = pairs.where(F.col("a") >= least).join(firsts, "first_word").join(seconds, "second_word")
    a, b, c = (F.col(name).cast("double") for name in "abc")
    cells = [(a, b * c), (b - a, b * (total - c)), (c - a, (total - b) * c), (total - b - c + a, (total - b) * (total - c))]
    parts = [F.when(seen > 0, seen * F.log(seen * total / chance)).otherwise(0.0) for seen, chance in cells]
    scored = joined.select(
        "first_word", "second_word", F.col("a").alias("occurrences"), (b * c / total).alias("expected"), (2 * sum(parts)).alias("score")
    )
    return scored.where((F.col("occurrences") > F.col("expected")) & (F.col("score") >= least_score))


def search_phrases(lines: DataFrame, phrases: DataFrame, best: int = 10) -> DataFrame:
    """``phrase, position, source, occurrences, score``: each phrase's ``best`` files, most relevant first.

    ``phrases`` has ``words``, an array; equal phrases are one. A file scores higher
    the more often it has the phrase, the shorter it is and the rarer the phrase.
    """
    lines = stored(lines_of_words(lines), "words")
    sizes = lines.groupBy("source").agg(F.sum(F.size("words")).alias("size"))
    files, mean = sizes.agg(F.count("*"), F.avg("size")).first()
    wanted = stored(phrases.select("words").where(F.size("words") > 0).distinct(), "phrases")
    lengths = [row[0] for row in wanted.select(F.size("words")).distinct().collect()]
    runs = F.flatten(F.array(*(runs_of_words(F.col("words"), length) for length in lengths))) if lengths else F.array("words")
    # Most runs are no phrase that is searched for, so they are left out before any are moved between tasks.
    slot = F.pmod(F.xxhash64("words"), F.lit(PHRASE_SLOTS)).alias("slot")
    hits = lines.select("source", F.explode(runs).alias("words")).select("source", "words", slot)
    hits = hits.join(F.broadcast(wanted.select(slot).distinct()), "slot", "left_semi")
    found = hits.groupBy("words", "source").agg(F.count("*").alias("occurrences"))
    found = stored(found.join(wanted, "words", "left_semi"), "phrase-hits")
    spread = found.groupBy("words").agg(F.count("*").alias("n"))
    f = F.col("occurrences")
    rarity = F.log(1 + (files - F.col("n") + 0.5) / (F.col("n") + 0.5))
    score = rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * F.col("size") / F.lit(float(mean or 1))))
    scored = found.join(spread, "words").join(sizes, "source").withColumn("score", score)
    order = Window.partitionBy("words").orderBy(F.desc("score"), "source")
    placed = scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= best)
    return placed.select(F.array_join("words", " ").alias("phrase"), "position", "source", "occurrences", "score")
