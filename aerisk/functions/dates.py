"""Date and time expressions. All instants are UTC; no expression reads the clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PREFIX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
ISO_DATE_ONLY = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})$"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_prefix(text: str | Column) -> Column:
    """The ``yyyy-MM-dd`` at the start of a text (a time part may follow); NULL otherwise."""
    return F.try_to_date(F.regexp_extract(as_col(text), ISO_DATE_PREFIX, 1), "yyyy-MM-dd")


def strict_date(text: str | Column) -> Column:
    """A text that is exactly ``yyyy-MM-dd`` as a date; anything else is NULL."""
    return F.try_to_date(F.regexp_extract(as_col(text), ISO_DATE_ONLY, 1), "yyyy-MM-dd")


def age_years(birth: Column, as_of: Column) -> Column:
    """Whole years completed by ``as_of`` (a 29 February birth completes on 28 February)."""
    return F.floor(F.months_between(as_of, birth, roundOff=False) / 12)


def ts_literal(value: dt.datetime | str) -> Column:
    """A UTC timestamp literal (naive datetimes and texts are read as UTC)."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def date_literal(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.make_date(F.lit(value.year), F.lit(value.month), F.lit(value.day))


def hour_bucket(ts: Column) -> Column:
    """The UTC hour that contains ``ts``, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def local_to_utc(local_text: Column, zone: Column) -> Column:
    """A wall-clock text (no offset) in a per-row IANA zone, as an instant.

    The text is read as a zone-less timestamp and rebuilt in ``zone``, so the
    session time zone plays no part. A repeated hour takes the earlier offset;
    a skipped hour moves forward. An unknown zone gives NULL.
    """
    wall = local_text.try_cast("timestamp_ntz")
    seconds = F.second(wall).cast("decimal(16,6)")
    return F.try_make_timestamp(F.year(wall), F.month(wall), F.dayofmonth(wall), F.hour(wall), F.minute(wall),
                                seconds, zone)


def display_time(ts: Column, zone: str, pattern: str) -> Column:
    """An instant rendered as wall-clock text in ``zone``, whatever the session time zone."""
    local = F.from_utc_timestamp(ts, zone)  # an instant whose UTC wall clock is the local time
    return F.date_format(F.to_utc_timestamp(local, F.current_timezone()), pattern)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
