"""Date and time Column builders that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tempora.config import BUCKET_ORIGIN

# Days from 0001-01-01 (ordinal 1) to 1970-01-01.
ORDINAL_OF_EPOCH = 719163


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_lit(value: dt.date | str) -> Column:
    return F.lit(as_date(value))


def utc_timestamp_lit(value: dt.datetime | str) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def bucket_start(date: Column, days: int, origin: dt.date = BUCKET_ORIGIN) -> Column:
    """Start of the fixed ``days``-long bucket containing ``date``.

    Buckets are counted from ``origin`` in both directions, so 7-day buckets
    with a Monday origin always start on a Monday.
    """
    if days == 1:
        return date
    offset = F.pmod(F.datediff(date, F.lit(origin)), F.lit(days))
    return F.date_sub(date, offset)


def date_ordinal(date: Column) -> Column:
    """Proleptic Gregorian day number with 0001-01-01 = 1."""
    return F.unix_date(date) + F.lit(ORDINAL_OF_EPOCH)


def parse_strict_date(text: Column) -> Column:
    """Parse a 'YYYY-MM-DD' string (after trimming); anything else is NULL."""
    t = F.trim(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def parse_naive_timestamp(text: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' or with 'T' as separator into TIMESTAMP_NTZ."""
    t = F.trim(text)
    pattern = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$"

    def part(i: int) -> Column:
        return F.regexp_extract(t, pattern, i).cast("int")

    return F.when(
        t.rlike(pattern),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )
