"""Backup dates: strict parsing on the driver and as Spark column expressions.

A backup date is written ``YYYYMMDD`` in directory names and job parameters. Only eight
digits naming a real calendar day are accepted; anything else is rejected with a message
that names the offending value, before any data is touched.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_DIGITS = re.compile(r"[0-9]{8}")


class BadDateError(ValueError):
    """A date parameter that is malformed or names no calendar day."""


def parse_day(value: str | _dt.date, what: str = "date") -> _dt.date:
    """Return ``value`` as a date; accept a ``date`` or an eight-digit ``YYYYMMDD`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    if not isinstance(value, str) or not _DAY_DIGITS.fullmatch(value):
        raise BadDateError(f"{what} {value!r} is not eight digits YYYYMMDD")
    try:
        return _dt.datetime.strptime(value, "%Y%m%d").date()
    except ValueError:
        raise BadDateError(f"{what} {value!r} names no calendar day") from None


def day_label(day: _dt.date) -> str:
    """``YYYYMMDD`` form of a date, as used in directory names."""
    return day.strftime("%Y%m%d")


def today_utc() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date()


def resolve_pair(prev: str | _dt.date | None, curr: str | _dt.date | None) -> tuple[_dt.date, _dt.date]:
    """Resolve a (prev, curr) pair: curr defaults to today (UTC), prev to the day before curr."""
    c = today_utc() if curr is None else parse_day(curr, "curr date")
    p = c - _dt.timedelta(days=1) if prev is None else parse_day(prev, "prev date")
    return p, c


def day_range(first: str | _dt.date, last: str | _dt.date) -> list[_dt.date]:
    """Every calendar day from ``first`` to ``last`` inclusive (a caller-given, bounded span)."""
    a, b = parse_day(first, "first day"), parse_day(last, "last day")
    return [a + _dt.timedelta(days=i) for i in range((b - a).days + 1)]


def strict_day(col: Column | str) -> Column:
    """Column expression: the date named by an eight-digit ``YYYYMMDD`` string, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def dump_dir_day(col: Column | str = "dump_dir") -> Column:
    """Date of a backup directory ``YYYYMMDD`` or of a hashed dump directory ``YYYYMMDDH``."""
    c = F.col(col) if isinstance(col, str) else col
    return strict_day(F.regexp_replace(c, "H$", ""))
