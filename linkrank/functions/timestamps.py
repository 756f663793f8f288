"""ISO 8601 instants as column expressions, independent of the session time zone.

Revision times are written ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or a
signed ``HH:MM`` offset. Anything else (date only, fractions of a second,
``+0:00``, impossible dates such as 30 February, words) is unreadable and
becomes NULL. Rendering and calendar bucketing work on epoch arithmetic, so
results never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict shape of a revision time: date, 'T', time in whole seconds, then Z or +HH:MM / -HH:MM.
ISO_INSTANT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"

_SECONDS_PER_DAY = 86400
_EPOCH_DATE = "1970-01-01"


def parse_instant(text: Column) -> Column:
    """Strictly parse ISO 8601 text with a zone into a timestamp; NULL when unreadable."""
    return F.when(
        text.rlike(ISO_INSTANT_REGEX),
        F.try_to_timestamp(text, F.lit(ISO_INSTANT_PATTERN)),
    )


def epoch_ms(ts: Column) -> Column:
    """Whole milliseconds since 1970-01-01T00:00:00Z (sub-millisecond part dropped)."""
    return F.unix_millis(ts)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.date_add(F.lit(_EPOCH_DATE).cast("date"), days)


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "MM")


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour containing an instant."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_iso(ts: Column) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, fractions dropped."""
    secs = F.unix_seconds(ts)
    of_day = F.pmod(secs, F.lit(_SECONDS_PER_DAY))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.lit("T"),
        two(F.floor(of_day / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(of_day, F.lit(60))),
        F.lit("Z"),
    )


_ISO_RE = re.compile(ISO_INSTANT_REGEX)


def parse_cutoff(text: str) -> datetime:
    """Validate a cutoff on the driver before any job starts; returns an aware UTC datetime.

    Raises ``ValueError`` for anything the column parser would read as NULL.
    """
    if not isinstance(text, str) or not _ISO_RE.match(text):
        raise ValueError(f"unreadable cutoff instant: {text!r}")
    value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return value.astimezone(timezone.utc)


def instant_literal(moment: datetime) -> Column:
    """A timestamp literal for an aware datetime, built from epoch microseconds."""
    delta = moment.astimezone(timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * _SECONDS_PER_DAY + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))
