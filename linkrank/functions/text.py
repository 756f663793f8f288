"""Tokenizers and link-list codecs as column expressions (no Python per row).

Two tokenizers are supported:

* ``whitespace``: maximal runs of characters other than space, TAB, LF, CR
  and FF. A vertical tab, a non-breaking space or any other Unicode space is
  part of a token. No empty tokens.
* ``space``: split at every single space after removing trailing spaces
  (U+0020 only). Empty pieces from a leading space or doubled spaces are
  tokens; an empty line gives one empty token; a non-empty line of spaces
  gives none. TAB, CR, vertical tab and form feed are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token pattern of the whitespace tokenizer: runs of anything but space, TAB, LF, CR, FF.
WHITESPACE_TOKEN_REGEX = r"[^ \t\n\r\f]+"


def whitespace_tokens(line: Column) -> Column:
    """Ordered token array of a line under the whitespace tokenizer."""
    return F.regexp_extract_all(line, F.lit(WHITESPACE_TOKEN_REGEX), 0)


def space_tokens(line: Column) -> Column:
    """Ordered token array of a line under the single-space tokenizer."""
    trimmed = F.rtrim(line)
    only_spaces = (line != F.lit("")) & (trimmed == F.lit(""))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def tokens(line: Column, mode: str = "whitespace") -> Column:
    """Token array of a line under the named tokenizer (``whitespace`` or ``space``)."""
    if mode == "whitespace":
        return whitespace_tokens(line)
    if mode == "space":
        return space_tokens(line)
    raise ValueError(f"unknown tokenizer mode: {mode!r}")


def distinct_out_links(links: Column, title: Column) -> Column:
    """Distinct links other than the page itself, sorted in binary order."""
    return F.array_sort(F.array_distinct(F.array_remove(links, title)))


def self_link_count(links: Column, title: Column) -> Column:
    """Number of entries of a link list exactly equal to the page's title."""
    return (F.size(links) - F.size(F.array_remove(links, title))).cast("bigint")


def pack_links(links: Column) -> Column:
    """Comma-joined text of a link list ('' for an empty list)."""
    return F.array_join(links, ",")


def unpack_links(text: Column) -> Column:
    """Link list from comma-joined text, empty entries dropped, order and repeats kept."""
    return F.array_remove(F.split(text, ",", -1), "")
