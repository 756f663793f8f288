"""Spelling variants of words: pairs one edit apart, found in a trie that is kept as a table.

The trie's table holds, for each node, the letters of its edges. A state of the
search is a word, the path taken in the trie and how much of that path is known
to exist. States start on the word's own path, take their one edit there and
then follow the rest of the word, joining the table level by level. Two words
one edit apart are equal in their first or in their last half, so edits are only
tried in the second half, once forwards and once on reversed words. Few nodes
are shared by many words there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import written

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: a row for each run of Latin letters of every text, A to Z in lower case; none for a null text."""
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit("[a-zÀ-ÿ]+"), 0)
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _node(path: Column) -> Column:
    """A trie node's name; tries of words and of reversed words share one table."""
    return F.xxhash64("reversed", path)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: all pairs of different words that one inserted, deleted or replaced letter turns into each other.

    ``words`` has distinct, non-null words in ``word``; each pair is listed both ways.
    """
    spelt = words.select("word", F.lit(False).alias("reversed")).union(words.select(F.reverse("word"), F.lit(True)))
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    at = F.explode(F.sequence(F.floor((F.length("word") - 1) / 2), F.length("word"))).alias("at")
    # The first half of a word's path needs no look-up; shorter words may branch off up to one letter earlier.
    edges = spelt.select("reversed", "word", at).select(
        _node(F.expr("left(word, at)")).alias("node"), F.expr("substr(word, at + 1, 1)").alias("letter")
    )
    trie = written(edges.groupBy("node").agg(F.collect_set("letter").alias("letters")), "trie")
    own = spelt.where("word <> ''").select("reversed", "word", at).where("at < length(word)")
    rest = F.expr("substr(word, at + 2)")
    # Leaving a letter out stays at the node; putting another in its place takes one of the node's other edges.
    left_out = own.select("reversed", "word", F.concat(F.expr("left(word, at)"), rest).alias("path"), F.col("at").alias("known"))
    letter = F.explode(F.expr("filter(letters, x -> x > substr(word, at + 1, 1))")).alias("letter")
    replaced = own.withColumn("node", _node(F.expr("left(word, at)"))).join(trie, "node").select("reversed", "word", "at", letter)
    replaced = replaced.select(
        "reversed", "word", F.concat(F.expr("left(word, at)"), "letter", rest).alias("path"), (F.col("at") + 1).alias("known")
    )
    states, step = left_out.union(replaced), 1
    nodes = trie.select("node")
    while step <= longest:
        # Steps double: most states end at once, and the others soon reach the end even of very long words.
        ahead = F.least(F.col("known") + step, F.length("path"))
        states = states.withColumn("known", ahead).withColumn("node", _node(F.expr("left(path, known)")))
        states = states.join(nodes, "node", "left_semi").drop("node")
        step *= 2
    turned = [F.when(F.col("reversed"), F.reverse(name)).otherwise(F.col(name)).alias(name) for name in ("word", "path")]
    ends = states.select(*turned).distinct().join(words.select(F.col("word").alias("path")), "path")
    return ends.select("word", F.col("path").alias("near")).union(ends.select("path", "word")).distinct()


def spelling_variants(occurrences: DataFrame, letters: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Words, and the much more frequent words they are probably variants of.

    ``occurrences`` has a row for each time a ``word`` occurs. Words with fewer
    than ``letters`` letters or ``least`` occurrences are left out, nulls too.
    Returns ``word, form, root, n, n_near, form_n``: ``form`` is the most frequent
    word one edit away (of equals, the first in order) if it occurs at least
    ``ratio`` times as often, else null; ``root`` is where following forms ends.
    """
    counted = occurrences.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
    counted = written(counted.where(F.col("n") >= least), "words")
    pairs = near_words(counted).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    )
    named = counted.join(best, "word", "left").withColumn("form_n", -F.col("best.minus_n"))
    named = named.withColumn("form", F.when(F.col("form_n") >= F.col("n") * ratio, F.col("best.near")))
    n_near = F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")
    form_n = F.when(F.col("form").isNotNull(), F.col("form_n")).alias("form_n")
    named = written(named.select("word", "form", "n", n_near, form_n), "forms")
    # Each form is much more frequent than the last, which bounds how many follow each other.
    most = counted.agg(F.max("n")).first()[0] or 1
    roots, reach = named.select("word", F.coalesce("form", "word").alias("root")), 1
    while reach < math.log(most, max(ratio, 2)):
        roots = written(roots, "roots")
        further = roots.toDF("root", "next")
        roots, reach = roots.join(further, "root").select("word", F.col("next").alias("root")), 2 * reach
    return named.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
