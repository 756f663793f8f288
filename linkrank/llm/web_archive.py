"""Web pages in ZIP packages of WARC records, read by byte range.

A package is a ZIP file whose members are stored, not compressed: a WARC file of
records that are compressed one by one, and an index with the place of each
record. The reader finds members through the ZIP directory (with its 64-bit
form for large packages) and fetches single records from where they lie,
without unpacking anything.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from typing import Any, BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.batches import map_rows
from linkrank.llm.tables import written
from linkrank.session import fresh_path, ship_by_value, table_path

ship_by_value(__name__)

#: Payload bytes from which a repeated payload is stored once.
REVISIT_BYTES = 1000
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ID_PREFIX = "urn:page:"

#: ZIP structures, without their signatures: end of directory, its 64-bit locator and form, directory entry, local header.
END, END_SIGNATURE = "<4x4H2LH", b"PK\x05\x06"
LOCATOR, LOCATOR_SIGNATURE = "<4xLQL", b"PK\x06\x07"
END_64, END_64_SIGNATURE = "<4xQ2H2L4Q", b"PK\x06\x06"
ENTRY, ENTRY_SIGNATURE = "<4x6H3L5H2L", b"PK\x01\x02"
LOCAL, LOCAL_SIGNATURE = "<4x5H3L2H", b"PK\x03\x04"
WIDE, WIDE_FIELD = 0xFFFFFFFF, 1


class Member(NamedTuple):
    """Where a stored member's bytes lie in the package."""

    start: int
    size: int


def read_range(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    found = file.read(size)
    if len(found) != size:
        raise ValueError("the package ends within a range that its directory names")
    return found


def zip_members(file: BinaryIO, size: int) -> dict[str, Member]:
    """Stored members of a ZIP file by name, from its central directory."""
    tail_at = max(0, size - struct.calcsize(END) - 0xFFFF)
    tail = read_range(file, tail_at, size - tail_at)
    end_at = tail.rfind(END_SIGNATURE)
    if end_at < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    *_, count, length, start, _ = struct.unpack_from(END, tail, end_at)
    locator_at = tail_at + end_at - struct.calcsize(LOCATOR)
    if locator_at >= 0 and (locator := read_range(file, locator_at, struct.calcsize(LOCATOR))).startswith(LOCATOR_SIGNATURE):
        wide = read_range(file, struct.unpack(LOCATOR, locator)[1], struct.calcsize(END_64))
        if not wide.startswith(END_64_SIGNATURE):
            raise ValueError("the 64-bit end of central directory isn't where its locator says")
        *_, count, length, start = struct.unpack(END_64, wide)
    directory, at, members = read_range(file, start, length), 0, {}
    for _ in range(count):
        if not directory.startswith(ENTRY_SIGNATURE, at):
            raise ValueError("broken entry in the central directory")
        _, _, _, method, _, _, _, packed, plain, name_size, extra_size, note_size, _, _, _, local = struct.unpack_from(ENTRY, directory, at
        )
        name_at = at + struct.calcsize(ENTRY)
        name = directory[name_at : name_at + name_size].decode()
        extra = directory[name_at + name_size : name_at + name_size + extra_size]
        plain, packed, local = wide_values(extra, plain, packed, local)
        at = name_at + name_size + extra_size + note_size
        if method == 0:
            header = read_range(file, local, struct.calcsize(LOCAL))
            if not header.startswith(LOCAL_SIGNATURE):
                raise ValueError(f"{name} isn't where the central directory says")
            members[name] = Member(local + struct.calcsize(LOCAL) + sum(struct.unpack(LOCAL, header)[-2:]), packed)
    return members


def wide_values(extra: bytes, *values: int) -> list[int]:
    """Sizes and offset of an entry; those that don't fit in 32 bits stand in its 64-bit extra field, in order."""
    at, wide = 0, b""
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<2H", extra, at)
        if kind == WIDE_FIELD:
            wide = extra[at + 4 : at + 4 + size]
        at += 4 + size
    found = (number for (number,) in struct.iter_unpack("<Q", wide[: len(wide) // 8 * 8]))
    return [next(found) if value == WIDE else value for value in values]


def warc_record(page_id: int | None, url: str | None, html: bytes | None, size: int, digest: str, first: int | None) -> bytes:
    """One record: the full response, or a revisit of page ``first`` that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + (html or b"")
    name = "" if page_id is None else page_id
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <{ID_PREFIX}{name}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url:
        lines.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if first is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{ID_PREFIX}{first}>",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict[str, Any]:
    """Headers, by lower-case name, and payload of a WARC record that holds an HTTP response.

    Fails if a payload doesn't have the size and digest that its headers name.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = {
        name.lower(): value.strip() for name, _, value in (x.partition(":") for x in head.decode().split("\r\n")[1:])
    }
    http, _, payload = rest[: int(headers["content-length"])].partition(b"\r\n\r\n")
    sizes = [line for line in http.decode().lower().split("\r\n") if line.startswith("content-length:")]
    size, digest = int(sizes[0].partition(":")[2]), base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
    # A revisit has no payload of its own, so only its headers can tell.
    if headers["warc-type"] == "response" and (len(payload), hashlib.sha1(payload).digest()) != (size, digest):
        raise ValueError(f"the payload of {headers['warc-record-id']} isn't the one that was stored")
    return headers | {"payload": payload, "payload-bytes": size, "payload-sha1": digest.hex()}


def open_store(path: str):
    """File system and inner path of a location that both the driver and executors reach."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` to packages below ``folder``, one for each task; returns their ``path``.

    Of equal payloads of at least ``REVISIT_BYTES`` bytes the one with the
    largest ``page_id`` is stored, the others refer to it. A null ``html`` is an
    empty payload; a null ``url`` leaves the address out. Repeated rows of the
    stored page are stored each time. A retried task writes a new file, and the
    result names only files of tasks that succeeded.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.select("*", F.length("payload").cast("long").alias("size"), F.sha1("payload").alias("digest"))
    repeated = (
        rows.where(F.col("size") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("first"), F.count("*").alias("times"))
        .where("times > 1")
        .select("digest", "first")
    )
    # Only ids travel in this join; a revisit's payload is dropped where the page is read.
    revisits = rows.select("page_id", "digest").join(repeated, "digest").where("page_id <> first").select("page_id", "first")
    stored = rows.join(revisits.distinct(), "page_id", "left")
    stored = stored.withColumn("payload", F.when(F.col("first").isNull(), F.col("payload")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few pages at a time become Python objects.
        parts = (batch.slice(at, 64) for batch in batches for at in range(0, batch.num_rows, 64))
        records = (row for part in parts for row in zip(*(column.to_pylist() for column in part.columns)))
        first = next(records, None)
        if first is None:
            return
        store, inner = open_store(folder)
        store.create_dir(inner, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        with store.open_output_stream(f"{inner}/{name}") as out:
            write_package(out, _chain(first, records))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    columns = stored.select("page_id", "url", "payload", "size", "digest", "first")
    return written(columns.mapInArrow(run, "path string"), "packages")


def _chain(first: tuple, rest: Iterable[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def write_package(out: BinaryIO, rows: Iterable[tuple]) -> None:
    """Write records and their index as stored members of one ZIP file."""
    index = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(RECORDS, "w", force_zip64=True) as member:
            offset = 0
            for page_id, url, payload, size, digest, first in rows:
                record = gzip.compress(warc_record(page_id, url, payload, size, digest, first), 1, mtime=0)
                member.write(record)
                place = {"url": url, "offset": offset, "length": len(record), "filename": RECORDS}
                index.write(f"{json.dumps(place)}\n".encode())
                offset += len(record)
        package.writestr(INDEX, index.getvalue())


def read_package(file: BinaryIO, size: int) -> Iterator[dict[str, Any]]:
    """Records of a package, each fetched by its own range."""
    members = zip_members(file, size)
    for line in read_range(file, *members[INDEX]).splitlines():
        place = json.loads(line)
        record = read_range(file, members[place["filename"]].start + place["offset"], place["length"])
        yield parse_record(gzip.decompress(record))


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the packages in column ``path``.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, payload``; size and digest are those of the full payload, which a
    revisit itself lacks. Without ``payloads`` that column is null.
    """

    def start():
        def work(paths: list[str]) -> Iterator[tuple]:
            for path in paths:
                store, inner = open_store(path)
                with store.open_input_file(inner) as file:
                    for record in read_package(file, file.size()):
                        yield (
                            page_of(record["warc-record-id"]),
                            record.get("warc-target-uri"),
                            record["payload-bytes"],
                            record["payload-sha1"],
                            record["warc-type"],
                            page_of(record.get("warc-refers-to")),
                            record["payload"] if payloads else None,
                        )

        return work

    schema = (
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long,"
        " payload binary"
    )
    # Packages are large and few beside their records, so each gets a task.
    return map_rows(packages.repartition(max(1, packages.count()), "path"), start, schema)


def page_of(record_id: str | None) -> int | None:
    """The page number in a record's id."""
    number = (record_id or "").strip("<>").removeprefix(ID_PREFIX)
    return int(number) if number else None


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archive packages and list what they hold."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    packages = write_packages(pages, fresh_path(spark, "web-archive"))
    return read_packages(packages, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
