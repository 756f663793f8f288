"""Revision log operators: raw records to typed revisions, validity, cutoffs and snapshots.

A raw record is one multi-line text block of the revision dump::

    REVISION <page_id> <rev_id> <title> <timestamp> <user> <user_id>
    MAIN <link> <link> ...
    TALK ...

Only the ``MAIN`` line lists links; a revision replaces all earlier links of
its page. Parsing is done with JVM regular expressions on the whole record, so
records of any length are handled without Python and inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.timestamps import parse_instant

# Last line starting 'REVISION ' (greedy prefix finds the last one; \A keeps a failed search from starting again at every character).
HEADER_LINE_REGEX = r"(?s)\A(?:.*\n)?(REVISION [^\n]*)"
# Last line equal to 'MAIN' or starting 'MAIN '.
LINKS_LINE_REGEX = r"(?s)\A(?:.*\n)?(MAIN(?: [^\n]*)?)(?=\n|\z)"
# A record with no characters other than LF.
EMPTY_RECORD_REGEX = r"\A\n*\z"
DIGITS_REGEX = r"\A[0-9]+\z"

REVISION_COLUMNS = ["title", "rev_id", "ts", "links"]


def _long_or_null(token: Column) -> Column:
    return F.when(token.rlike(DIGITS_REGEX), token.try_cast("bigint"))


def parse_revisions(
    records: DataFrame, record_col: str = "record", keep_record: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Typed revisions, one row per input row (repeats included).

    Columns ``page_id, rev_id, title, ts_text, ts, links`` (plus ``record`` and
    ``has_header`` when ``keep_record``). Missing header fields are NULL;
    ``links`` is NULL without a ``MAIN`` line and ``[]`` for a bare tag.
    """
    record = F.col(record_col)
    # One pass over each record: the one-element inline keeps later filters from
    # being pushed below it, which would otherwise evaluate the regexes again.
    lines = records.select(
        *carry,
        F.inline(
            F.array(
                F.struct(
                    record.alias("_record"),
                    F.regexp_extract(record, HEADER_LINE_REGEX, 1).alias("_header"),
                    F.regexp_extract(record, LINKS_LINE_REGEX, 1).alias("_main"),
                )
            )
        ),
    )
    header = F.col("_header")
    links_line = F.col("_main")
    # The same once more, so that a condition on title or links doesn't split each line again.
    links = F.regexp_extract_all(F.substring(links_line, 5, 1 << 30), F.lit("[^ ]+"), 0)
    staged = lines.select(
        *carry,
        "_record",
        F.inline(
            F.array(
                F.struct(
                    F.when(header != "", F.split(header, " ", -1)).alias("_tokens"),
                    F.when(links_line != "", links).alias("links"),
                )
            )
        ),
    )
    tok = F.col("_tokens")
    title_tok = F.get(tok, 3)
    parsed = staged.select(
        *carry,
        "_record",
        tok.isNotNull().alias("has_header"),
        _long_or_null(F.get(tok, 1)).alias("page_id"),
        _long_or_null(F.get(tok, 2)).alias("rev_id"),
        F.when(title_tok != "", title_tok).alias("title"),
        F.get(tok, 4).alias("ts_text"),
        "links",
    ).withColumn("ts", parse_instant(F.col("ts_text")))
    cols = [*carry, "page_id", "rev_id", "title", "ts_text", "ts", "links"]
    if keep_record:
        return parsed.select(*cols, "has_header", F.col("_record").alias("record"))
    return parsed.select(*cols)


def valid_revisions(parsed: DataFrame, keep_record: bool = False, unreadable_time: str = "oldest") -> DataFrame:
    """Usable revisions: title and links present.

    ``unreadable_time="oldest"`` keeps a revision whose time could not be read,
    with ts NULL, which orders before every known time; ``"drop"`` removes it.
    """
    if unreadable_time not in ("oldest", "drop"):
        raise ValueError(f"unreadable_time must be 'oldest' or 'drop', got {unreadable_time!r}")
    cols = REVISION_COLUMNS + (["record"] if keep_record else [])
    usable = F.col("title").isNotNull() & F.col("links").isNotNull()
    if unreadable_time == "drop":
        usable = usable & F.col("ts").isNotNull()
    return parsed.where(usable).select(*cols)


def rejection_reason(record: Column) -> Column:
    """First reason a parsed record cannot be used; NULL for a usable, timed revision."""
    return (
        F.when(record.rlike(EMPTY_RECORD_REGEX), "empty")
        .when(~F.col("has_header"), "no_header")
        .when(F.col("title").isNull(), "no_title")
        .when(F.col("links").isNull(), "no_links")
        .when(F.col("ts").isNull(), "bad_time")
    )


def quarantine_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Records that are not usable revisions with a readable time, with the reason."""
    parsed = parse_revisions(records, record_col, keep_record=True)
    return (
        parsed.withColumn("reason", rejection_reason(F.col("record")))
        .where(F.col("reason").isNotNull())
        .select("record", "reason")
    )


def revisions_until(revs: DataFrame, cutoff: Column) -> DataFrame:
    """Revisions at or before the cutoff (inclusive); unknown times are kept as oldest."""
    return revs.where((F.col("ts") <= cutoff) | F.col("ts").isNull())


def newest_by_title(revs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One winning revision per title: greatest ts, then rev_id, then links array.

    NULL ts and NULL rev_id order lowest. Expressed as a max over a struct, so
    Spark combines partial winners before the shuffle and a page with a huge
    history never lands whole in one task.
    """
    extra = extra or []
    winner = F.max(F.struct("ts", "rev_id", "links", *extra)).alias("_w")
    return revs.groupBy("title").agg(winner).select(
        "title", "_w.rev_id", "_w.ts", "_w.links", *[f"_w.{c}" for c in extra]
    )


def latest_revision(revs: DataFrame, cutoff: Column) -> DataFrame:
    """Snapshot at an instant: newest revision per title at or before the cutoff."""
    return newest_by_title(revisions_until(revs, cutoff))


def record_id(record: Column) -> Column:
    """Strong hash that stands for a record's text, so the text itself is never shuffled."""
    return F.unhex(F.sha2(record, 256))


def tied_newest(revs_with_record: DataFrame, value: str) -> DataFrame:
    """Per title ``title, ts, tied``: greatest ts and the distinct records that have it, each with its ``value``.

    Revisions without a ts are ignored. They are first gathered by title and ts,
    so a page with a huge history is spread by its times; one scan is enough.
    """
    record = F.struct(record_id(F.col("record")).alias("record"), F.col(value))
    timed = revs_with_record.where(F.col("ts").isNotNull()).select("title", "ts", record.alias("_r"))
    by_time = timed.groupBy("title", "ts").agg(F.collect_set("_r").alias("tied"))
    newest = by_time.groupBy("title").agg(F.max(F.struct("ts", "tied")).alias("_w"))
    return newest.select("title", "_w.ts", "_w.tied")


def latest_revision_merged(revs_with_record: DataFrame, cutoff: Column) -> DataFrame:
    """Snapshot where all revisions tied for the newest time contribute their links.

    Input needs ``record``. Output: ``title, ts, n_revisions, links`` with links
    the sorted distinct union of the tied revisions' links.
    """
    tied = tied_newest(revs_with_record.where(F.col("ts") <= cutoff), "links")
    return tied.select(
        "title",
        "ts",
        F.size("tied").cast("bigint").alias("n_revisions"),
        F.array_sort(F.array_distinct(F.flatten("tied.links"))).alias("links"),
    )


def link_occurrences(tied: DataFrame) -> DataFrame:
    """``title, dst, occurrences``: how often each link appears in the link lists of a title's tied revisions."""
    links = tied.select("title", F.explode(F.flatten("tied.links")).alias("dst"))
    return links.groupBy("title", "dst").agg(F.count(F.lit(1)).alias("occurrences"))


def last_edit_time(revs: DataFrame) -> DataFrame:
    """Newest edit time of every title (NULL when all its times are unknown)."""
    return revs.groupBy("title").agg(F.max("ts").alias("last_ts"))


def newest_ties(revs_with_record: DataFrame) -> DataFrame:
    """Titles whose greatest ts is shared by two or more distinct records."""
    return (
        tied_newest(revs_with_record, "rev_id")
        .where(F.size("tied") >= 2)
        .select(
            "title",
            "ts",
            F.size("tied").cast("bigint").alias("tied"),
            F.array_sort(F.filter("tied.rev_id", lambda rev_id: rev_id.isNotNull())).alias("rev_ids"),
        )
    )


def distinct_records(revs_with_record: DataFrame) -> DataFrame:
    """One row per distinct record text; ``record`` becomes its hash."""
    return revs_with_record.withColumn("record", record_id(F.col("record"))).dropDuplicates(["record"])


def revision_counts(revs_with_record: DataFrame) -> DataFrame:
    """History size and span per title over distinct records."""
    return (
        distinct_records(revs_with_record)
        .groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("revisions"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.when(F.col("ts").isNull(), 1)).alias("unknown_time"),
        )
    )


def repeated_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Distinct record texts occurring more than once, with parsed title and rev_id."""
    copies = (
        records.groupBy(F.col(record_col).alias("record"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
    parsed = parse_revisions(copies, "record", keep_record=True, carry=("copies",))
    return parsed.select("record", "title", "rev_id", "copies")
