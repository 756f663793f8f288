"""Main text of web pages, found with wrappers inferred from pages of the same host.

A page is a stream of tokens: containers that open and close, and runs of text
blocks. The streams of a host's pages with one layout are aligned one after
another. Where they agree the wrapper keeps the token, equal text stays fixed and
unequal text becomes a slot; neighbouring blocks of a kind are one repeated group;
what only some pages have becomes optional. The wrapper, a regular expression
without unions, then tells which container holds the main text, and which texts
are part of the template.
"""

from __future__ import annotations

import html as markup
import json
import re
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.batches import map_rows
from linkrank.llm.tables import written
from linkrank.session import ship_by_value, table_path

ship_by_value(__name__)

#: Pages on which a text must stand in the same place before it counts as part of the template.
FIXED_ON_PAGES = 4
#: Share of a layout's changing text that the container of its main text holds.
MAIN_SHARE = 0.7

#: Elements that hold blocks or other containers.
CONTAINERS = frozenset("html body main article section div nav header footer aside form ul ol dl table center fieldset".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr caption blockquote pre figure figcaption address hr details summary".split()
)
#: Elements that never belong to the main text.
OUTSIDE = frozenset(
    "head title nav header footer aside form button select option label menu dialog iframe object audio video canvas".split()
)
#: Words in a class, id or role that mark such parts.
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog disqus footer menu modal nav navbar navigation newsletter notice notices pagination"
    " popup promo promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar"
    " widget widgets".split()
)
MAIN = ("article", "main")

#: Comments, elements whose content isn't markup, tags, and declarations; each also ends with the page.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|math)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
NUMBER = re.compile(r"[0-9]+")


class Block(NamedTuple):
    """A block's text, its element, and the containers around it from the outside in."""

    text: str
    kind: str
    inside: tuple[str, ...]


def is_outside(name: str, words: list[str]) -> bool:
    if name in OUTSIDE:
        return True
    return name not in ("html", "body", *MAIN) and not OUTSIDE_WORDS.isdisjoint(words)


def text_blocks(page: str) -> Iterator[Block]:
    """Blocks of a page that may belong to its main text, in page order, with character references decoded."""
    stack: list[tuple[str, str, bool]] = []
    skipped, kind, parts, at = 0, "", [], 0

    def block() -> Iterator[Block]:
        if text := " ".join(markup.unescape("".join(parts)).split()):
            yield Block(text, kind, tuple(label for _, label, _ in stack))
        parts.clear()

    for token in TOKEN.finditer(page):
        if not skipped:
            parts.append(page[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if name == "br" or name in ("td", "th"):
            parts.append(" ")
        if name in BLOCKS:
            yield from block()
            kind = "" if token["end"] else name
        elif name in CONTAINERS or name in OUTSIDE:
            yield from block()
            kind = ""
            if not token["end"]:
                marks = " ".join(next(filter(None, found), "") for found in NAMED.findall(token["rest"] or "")).lower()
                marks = " ".join(NUMBER.sub("", marks).split())  # ids often number the page
                out = is_outside(name, WORD.findall(marks))
                stack.append((name, f"{name}.{marks}" if marks else name, out))
                skipped += out
            elif any(opened == name for opened, _, _ in stack):
                while True:
                    opened, _, out = stack.pop()
                    skipped -= out
                    if opened == name:
                        break
    if not skipped:
        parts.append(page[at:])
    yield from block()


class Field(NamedTuple):
    """A place of a page or wrapper: a container that opens or closes, or a run of blocks of one kind.

    ``head`` has the checksums of the blocks with which the run begins on all
    pages, ``tail`` of those with which it ends; ``tail`` is None if the whole run is equal.
    """

    name: str
    pages: int = 1
    head: list[int] = []
    tail: list[int] | None = None
    length: int = 0

    @property
    def fixed(self) -> bool:
        return self.tail is None


def read_page(page: str) -> tuple[list[Field], list[str]]:
    """The page's token stream, and the texts of the blocks in its runs."""
    tokens: list[Field] = []
    texts: list[str] = []
    around: tuple[str, ...] = ()
    for text, kind, inside in [*text_blocks(page), Block("", "", ())]:
        shared = next((i for i, (a, b) in enumerate(zip(around, inside)) if a != b), min(len(around), len(inside)))
        tokens += [Field(f"</{label}>") for label in reversed(around[shared:])]
        tokens += [Field(f"<{label}>") for label in inside[shared:]]
        around, name = inside, f"({kind or 'text'})+"
        if text:
            texts.append(text)
            before = tokens.pop() if tokens and tokens[-1].name == name else Field(name)
            tokens.append(before._replace(head=[*before.head, zlib.crc32(text.encode())], length=before.length + len(text)))
    return tokens, texts


def runs(tokens: list[Field]) -> Iterator[tuple[Field, list[str]]]:
    """Each run of blocks with the containers around it."""
    stack: list[str] = []
    for field in tokens:
        if field.name.startswith("</"):
            if stack:
                stack.pop()
        elif field.name.startswith("<"):
            stack.append(field.name[1:-1])
        else:
            yield field, stack


def layout(tokens: list[Field]) -> int:
    """A checksum of the containers around the page's longest text: pages of one layout have it there."""
    longest, place = 0, ""
    for field, stack in runs(tokens):
        if field.length > longest:
            longest, place = field.length, " ".join(stack)
    return zlib.crc32(place.encode())


def shared_start(one: list[int], other: list[int]) -> list[int]:
    return one[: next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))]


def merge(one: Field, other: Field) -> Field:
    """The field that stands for both: what differs becomes a slot between what they begin and end with."""
    tail = None
    if not (one.fixed and other.fixed and one.head == other.head):
        ends = [field.head if field.tail is None else field.tail for field in (one, other)]
        tail = shared_start(ends[0][::-1], ends[1][::-1])[::-1]
    head = shared_start(one.head, other.head)
    return Field(one.name, one.pages + other.pages, head, tail, one.length + other.length)


def align(wrapper: list[Field], other: list[Field]) -> list[Field]:
    """Generalise a wrapper so that it also fits another wrapper or page; what only one of them has is optional."""
    names = [[field.name for field in fields] for fields in (wrapper, other)]
    if names[0] == names[1]:
        return list(map(merge, wrapper, other))
    merged: list[Field] = []
    for same, a, a_end, b, b_end in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if same == "equal":
            merged += map(merge, wrapper[a:a_end], other[b:b_end])
        else:
            merged += wrapper[a:a_end] + other[b:b_end]
    return merged


def mark(stack: list[str], checksum: int) -> int:
    """A block's checksum together with its container."""
    return zlib.crc32(f"{stack[-1] if stack else ''} {checksum}".encode())


def main_region(wrapper: list[Field]) -> tuple[list[str], list[int]]:
    """The containers of a layout's main text, and marks of the blocks that belong to its template.

    An article or main element of the wrapper is taken at its word, fixed texts
    included. Else it is the innermost container with most of the text that changes
    from page to page; without one it is the whole page.
    """
    changing: dict[str, int] = {}
    depth: dict[str, int] = {}
    named, marks = [], set()
    for field, stack in runs(wrapper):
        named += [label for label in stack if label.split(".")[0] in MAIN]
        if field.pages >= FIXED_ON_PAGES:
            marks.update(mark(stack, checksum) for checksum in [*field.head, *(field.tail or ())])
        if not field.fixed or field.pages < FIXED_ON_PAGES:
            for label in {"", *stack}:
                changing[label] = changing.get(label, 0) + field.length
        depth |= {label: at for at, label in enumerate(stack)}
    if named:
        return sorted(set(named)), []
    enough = [label for label, length in changing.items() if label and length >= MAIN_SHARE * changing[""]]
    return [max(enough, key=depth.__getitem__)] if enough else [], sorted(marks)


def main_text(tokens: list[Field], texts: list[str], region: list[str], fixed: frozenset[int]) -> str:
    """Blocks inside the region, one a line; the whole page's if it has no such region.

    Of each run, fixed blocks at its beginning and end are left out.
    """
    inside, everything, at = [], [], 0
    for field, stack in runs(tokens):
        marks = [mark(stack, checksum) in fixed for checksum in field.head]
        first = next((i for i, known in enumerate(marks) if not known), len(marks))
        last = len(marks) - next((i for i, known in enumerate(reversed(marks)) if not known), 0)
        own = texts[at + first : at + last]
        at += len(marks)
        everything += own
        if not region or any(label in region for label in stack):
            inside.append(own)
    return "\n".join(text for own in inside for text in own) if inside else "\n".join(everything)


def coded(fields: list[Field]) -> str:
    return json.dumps(fields, separators=(",", ":"))


def decoded(text: str) -> list[Field]:
    return [Field(*field) for field in json.loads(text)]


def joined_wrappers(wrappers: DataFrame) -> DataFrame:
    """``host, layout, wrapper`` with one wrapper for each host and layout in each task; one is held at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = (
            (*key, coded(reduce(align, (decoded(wrapper) for _, _, wrapper in same))))
            for key, same in groupby(rows, key=lambda row: row[:2])
        )
        while part := list(islice(found, 256)):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*part))), names=["host", "layout", "wrapper"])

    return wrappers.sortWithinPartitions("host", "layout", "wrapper").mapInArrow(run, "host string, layout long, wrapper string")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row: its main text, empty if there is none.

    A null ``html`` is an empty page. Pages without an address count as one host.
    All pages of a host with one layout shape its wrapper, and equal pages do so
    once. Wrappers are first inferred from the pages that a task has, then
    joined, so a host with very many pages is spread over tasks.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def parse():
        def work(ids, urls, hosts, sources) -> Iterator[tuple]:
            for page_id, url, name, source in zip(ids, urls, hosts, sources):
                tokens, texts = read_page(source)
                yield page_id, url, name, layout(tokens), coded(tokens), texts

        return work

    schema = "page_id long, url string, host string, layout long, tokens string, texts array<string>"
    parsed = written(map_rows(rows, parse, schema), "page-blocks")
    single = parsed.select("host", "layout", F.col("tokens").alias("wrapper")).distinct()
    wrappers = joined_wrappers(joined_wrappers(single).repartition("host", "layout"))

    def regions():
        return lambda hosts, layouts, found: (
            (name, kind, *main_region(decoded(wrapper))) for name, kind, wrapper in zip(hosts, layouts, found)
        )

    # Stored, so that the join knows their size and only moves pages if there are very many hosts.
    found = written(map_rows(wrappers, regions, "host string, layout long, region array<string>, fixed array<long>"), "regions")

    def texts():
        def work(ids, urls, streams, blocks, places, fixed) -> Iterator[tuple]:
            for page_id, url, tokens, own, region, known in zip(ids, urls, streams, blocks, places, fixed):
                yield page_id, url, main_text(decoded(tokens), own, region, frozenset(known))

        return work

    joined = parsed.join(found, ["host", "layout"]).select("page_id", "url", "tokens", "texts", "region", "fixed")
    return map_rows(joined, texts, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page and its length in characters."""
    found = extract_text(spark.read.parquet(table_path(data_dir, "pages")))
    return found.select("*", F.length("text").cast("long").alias("n_chars"))
