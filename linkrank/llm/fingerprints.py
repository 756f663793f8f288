"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

A longer text keeps more hashes, so fingerprints of very unequal texts stay
comparable. A text with few hashes in that fraction keeps its lowest ones, so
short texts keep all. The fingerprint of several texts together follows from
theirs. All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: One in so many shingle hashes is kept.
SCALE = 8
#: A text keeps at least so many of its lowest hashes, or all if it has fewer.
LEAST_KEPT = 32
#: Hashes below this one are always kept. Of 16 hexadecimal digits, 12 are written.
HIGHEST_KEPT = -(1 << 63) + (1 << 64) // SCALE
DIGITS = 12


def lowest(hashes: Column) -> Column:
    """The sorted hashes that a sketch keeps."""
    low = F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h < HIGHEST_KEPT)))
    few = F.slice(F.sort_array(F.array_distinct(hashes)), 1, LEAST_KEPT)
    return F.when(F.size(low) >= LEAST_KEPT, low).otherwise(few)


def with_sketches(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Add a sorted array of kept hashes, named by each key, for the text column that is its value.

    A shingle is a run of up to five lower-cased words from each word on, so the
    last ones are shorter. Only null, empty and blank texts have an empty sketch.
    """
    # Words are hashed in a projection of their own: the next one reads each hash several times.
    hashed = df.withColumns(
        {
            f"_{name}_words": F.transform(
                F.split(F.trim(F.lower(F.coalesce(F.col(text), F.lit("")))), r"\s+"), lambda word: F.xxhash64(word)
            )
            for name, text in texts.items()
        }
    )

    def shingles(words: Column) -> Column:
        return F.transform(words, lambda word, at: F.xxhash64(word, *(F.get(words, at + i) for i in range(1, SHINGLE_WORDS))))

    # So are shingles, for the same reason.
    hashed = hashed.withColumns(
        {
            f"_{name}_shingles": F.when(F.coalesce(F.col(text), F.lit("")).rlike(r"\S"), shingles(F.col(f"_{name}_words")))
            .otherwise(F.array().cast("array<long>"))
            for name, text in texts.items()
        }
    )
    kept = {name: lowest(F.col(f"_{name}_shingles")) for name in texts}
    return hashed.withColumns(kept).drop(*(f"_{name}_{part}" for name in texts for part in ("words", "shingles")))


def written_out(sketch: Column) -> Column:
    """A sketch as text: its hashes in order, 12 hexadecimal digits each."""
    return F.array_join(F.transform(sketch, lambda h: F.substring(F.lpad(F.hex(h), 16, "0"), 1, DIGITS)), "")


def reach(sketch: Column) -> Column:
    """The hash up to which a sketch holds all hashes of its text."""
    return F.when(F.size(sketch) < LEAST_KEPT, F.lit((1 << 63) - 1)).otherwise(
        F.greatest(F.array_max(sketch), F.lit(HIGHEST_KEPT - 1))
    )


def within(sketch: Column, other: Column) -> Column:
    """Those hashes of a sketch that the other one would hold if its text had them."""
    return F.filter(sketch, lambda h: h <= reach(other))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles among those of either text; equal sketches are fully alike."""
    shared = F.size(F.array_intersect(one, other))
    return F.when(one == other, F.lit(1.0)).otherwise(
        shared / (F.size(within(one, other)) + F.size(within(other, one)) - shared)
    )


def containment(one: Column, other: Column) -> Column:
    """Estimated share of the first text's shingles that the second one holds; null if no hash can tell."""
    known = F.size(within(one, other))
    return F.when(known > 0, F.size(F.array_intersect(one, other)) / known)


def merged(one: Column, other: Column) -> Column:
    """Sketch of both texts together."""
    return lowest(F.array_union(one, other))


def compare_versions(df: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and how alike ``text`` is to ``edited`` and to ``next_text``.

    Keeps ``doc_id``; returns one row per input row.
    """
    found = with_sketches(df, {"sketch": "text", "edited_sketch": "edited", "next_sketch": "next_text"})
    return found.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        written_out(F.col("sketch")).alias("fingerprint"),
        written_out(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
