"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel import config

_LONG_PATTERN = r"^[+-]?[0-9]+\z"
# \\z, unlike $, does not match before a final line break.
# 'yyyy-MM-dd HH:mm:ss' with an optional fraction such as '.0'.
_WALLCLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,9})?\z"


def col_of(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- literals

def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    """A DATE literal."""
    text = value.isoformat() if isinstance(value, dt.date) else value
    return F.lit(text).cast("date")


def to_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A Python datetime from a datetime, date or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def to_date(value: dt.datetime | dt.date | str) -> dt.date:
    """A Python date from a datetime, date or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value[:10])


# ---------------------------------------------------------------- parsing

def split_fields(line: Column | str, sep: str = config.FIELD_SEP) -> Column:
    """Split delimited text, keeping empty and trailing empty fields."""
    return F.split(col_of(line), sep, -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field, NULL when the line is too short (never raises)."""
    return F.get(fields, index)


def parse_long(text: Column) -> Column:
    """Base-10 signed 64-bit integer; NULL for anything else.

    Stricter than a cast: no surrounding spaces, no fraction, no overflow.
    """
    return F.when(text.rlike(_LONG_PATTERN), text.try_cast("bigint"))


def parse_wallclock(text: Column, shape_checked: bool = False) -> Column:
    """Wall-clock 'yyyy-MM-dd HH:mm:ss[.f]' as TIMESTAMP_NTZ; NULL if invalid.

    The text must have exactly that shape (checked here unless the caller
    already did); Spark's own time-zone-free cast then rejects impossible
    dates and times (month 13, February 30, hour 24, '0000-00-00 ...') with
    NULL, whatever the session's ANSI setting.  Digits beyond microseconds
    are truncated.
    """
    ts = text.try_cast("timestamp_ntz")
    return ts if shape_checked else F.when(text.rlike(_WALLCLOCK_PATTERN), ts)


def parse_list(text: Column, sep: str = ",", strip_braces: bool = False) -> Column:
    """'1,2,3' (optionally '{1,2,3}') as array<bigint>; empty text gives []."""
    body = F.regexp_extract(text, r"^\{(.*)\}$", 1) if strip_braces else text
    pieces = F.filter(F.split(body, sep, -1), lambda p: p != "")
    return F.transform(pieces, lambda p: parse_long(F.trim(p)))


def format_list(items: Column, sep: str = ",", distinct: bool = False) -> Column:
    """Join an array as text, ascending, optionally without repeats."""
    arr = F.array_distinct(items) if distinct else items
    return F.array_join(F.array_sort(arr), sep)


# ---------------------------------------------------------------- time windows

def cutoff_of(as_of: dt.datetime | dt.date | str, days: int) -> dt.datetime:
    """Midnight starting date(as_of) minus ``days`` days."""
    day = to_date(as_of) - dt.timedelta(days=days)
    return dt.datetime(day.year, day.month, day.day)


def window_cutoff(as_of: dt.datetime | dt.date | str, days: int) -> Column:
    """The cutoff of a trailing window as a TIMESTAMP_NTZ literal."""
    return ts_lit(cutoff_of(as_of, days))


def within_window(ts: Column | str, as_of, days: int) -> Column:
    """Strictly after the window's cutoff, with no upper bound (future rows pass)."""
    return col_of(ts) > window_cutoff(as_of, days)


def run_labels(as_of) -> tuple[dt.date, dt.datetime]:
    """(run date, computed-at instant) of a run."""
    moment = to_datetime(as_of)
    return moment.date(), moment


# ---------------------------------------------------------------- refresh cycles

def refresh_cycle(as_of) -> tuple[int, dt.datetime, int]:
    """(cycle number, cycle start, slot parity) of the three-day refresh cycle."""
    seconds = int((to_datetime(as_of) - config.REFRESH_EPOCH).total_seconds() // 1)
    cycle = seconds // config.REFRESH_PERIOD_SECONDS
    start = config.REFRESH_EPOCH + dt.timedelta(seconds=cycle * config.REFRESH_PERIOD_SECONDS)
    return cycle, start, cycle % 2


def refresh_cycle_cols(ts: Column | str) -> tuple[Column, Column, Column]:
    """Column form of :func:`refresh_cycle`: (cycle, cycle_start, slot)."""
    epoch = ts_lit(config.REFRESH_EPOCH)
    seconds = F.timestamp_diff("SECOND", epoch, col_of(ts))
    period = F.lit(config.REFRESH_PERIOD_SECONDS)
    cycle = F.floor(seconds / period).cast("bigint")
    start = F.timestamp_add("SECOND", cycle * period, epoch)
    return cycle, start, F.pmod(cycle, F.lit(2)).cast("int")


def keep_quantile(n_itemsets: Column, target: Column) -> Column:
    """1 - round(target / n, 4), rounding halves away from zero."""
    return F.lit(1.0) - F.round(target.cast("double") / n_itemsets.cast("double"), 4)
