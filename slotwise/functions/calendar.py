"""Dates, local times and slot times as Column expressions.

Each business books in its own IANA zone (São Paulo when unknown). Instants
are converted to the zone's wall clock before taking a date or a minute of
day; the session zone is UTC (see :func:`slotwise.session.prepare`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/Sao_Paulo"
HORIZON_DAYS = 20

# Daily start times offered when a business publishes no availability:
# hourly from 09:00 to 19:00 without the 12:00 lunch hour.
SLOT_TEMPLATE = ["09:00", "10:00", "11:00", "13:00", "14:00", "15:00", "16:00", "17:00", "18:00", "19:00"]

# Portuguese short weekday names, Sunday first, and month names, January first.
WEEKDAY_LABELS = ["dom", "seg", "ter", "qua", "qui", "sex", "sáb"]
MONTH_LABELS = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]

# Spark's dayofweek numbers Sunday 1 and Monday 2; both are closed days.
CLOSED_DAYS_OF_WEEK = (1, 2)

# \z, unlike $, does not accept a line feed after the time.
_SLOT_PATTERN = r"^([0-9]{1,2}):([0-9]{2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zone_or_default(c: str | Column) -> Column:
    return F.coalesce(_col(c), F.lit(DEFAULT_ZONE))


def local_wall_clock(instant: str | Column, zone: str | Column) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of a UTC instant in ``zone``."""
    return F.from_utc_timestamp(_col(instant), _col(zone)).cast("timestamp_ntz")


def local_date(instant: str | Column, zone: str | Column) -> Column:
    return F.to_date(local_wall_clock(instant, zone))


def local_minute(instant: str | Column, zone: str | Column) -> Column:
    """Minute of day of the instant's wall clock; seconds are ignored."""
    wall = local_wall_clock(instant, zone)
    return F.hour(wall) * 60 + F.minute(wall)


def slot_minute(c: str | Column) -> Column:
    """Minute of day of an 'H:mm' or 'HH:mm' text; null when it does not parse."""
    c = _col(c)
    ok = c.rlike(_SLOT_PATTERN)
    hours = F.regexp_extract(c, _SLOT_PATTERN, 1).cast("int")
    minutes = F.regexp_extract(c, _SLOT_PATTERN, 2).cast("int")
    return F.when(ok, hours * 60 + minutes)


def template_array() -> Column:
    return F.array(*[F.lit(t) for t in SLOT_TEMPLATE])


def is_template_time(c: str | Column) -> Column:
    return _col(c).isin(*SLOT_TEMPLATE)


def weekday_label(d: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), F.dayofweek(_col(d)))


def month_label(d: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in MONTH_LABELS]), F.month(_col(d)))


def is_open_day(d: Column) -> Column:
    return ~F.dayofweek(d).isin(*CLOSED_DAYS_OF_WEEK)


def open_days(today: Column, horizon: int = HORIZON_DAYS) -> Column:
    """Array of the open dates among ``today`` .. ``today + horizon - 1``, in order."""
    return F.filter(
        F.sequence(today, F.date_add(today, horizon - 1)),
        lambda d: ~F.dayofweek(d).isin(*CLOSED_DAYS_OF_WEEK),
    )


def is_past_slot(booking_date: Column, minute: Column, now_date: Column, now_minute: Column) -> Column:
    """A slot is past only on the local today, at or before the current minute."""
    return (booking_date == now_date) & (minute <= now_minute)


def utc_stamp(wall_clock: Column, zone: Column) -> Column:
    """iCalendar UTC stamp of a wall-clock time in ``zone``: yyyyMMdd'T'HHmmss'Z'."""
    return F.date_format(F.convert_timezone(zone, F.lit("UTC"), wall_clock), "yyyyMMdd'T'HHmmss'Z'")


def instant(as_of: dt.datetime) -> Column:
    """A TIMESTAMP literal for ``as_of``; a naive value is read as UTC."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(as_of.timestamp()) * 1_000_000 + as_of.microsecond))
