"""Time columns: UTC wall clock, period buckets, calendar parts and text forms.

Every expression here works on ``timestamp_ntz`` or ``date`` values, so results
never depend on ``spark.sql.session.timeZone``.  ``date_trunc`` and
``date_format`` are avoided on timestamps because they go through the session
zone and shift at clock changes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(instant: Column | str) -> Column:
    """A UTC instant (``timestamp``) as its UTC wall-clock time (``timestamp_ntz``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.expr(_NTZ_EPOCH))


def day_start(day: Column | str) -> Column:
    """A date at 00:00 as ``timestamp_ntz``."""
    return _col(day).cast("timestamp_ntz")


def day_end(day: Column | str) -> Column:
    """The last microsecond of a date, 23:59:59.999999, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.lit(86_400_000_000 - 1), day_start(day))


def ntz_literal(value: _dt.date | _dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal from a date, a naive datetime or ISO text.

    Built from text: casting text (or a date) to ``timestamp_ntz`` involves
    no zone, while a Python datetime would arrive as an instant.
    """
    if isinstance(value, _dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def utc_instant_literal(value: _dt.date | _dt.datetime) -> Column:
    """The UTC instant of a wall-clock date or time, as a ``timestamp`` literal.

    Used to bound scans of feeds stored as instants, so the bound reaches the
    Parquet reader as a pushed filter.
    """
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    return F.lit(value.replace(tzinfo=_dt.timezone.utc))


def hour_start(ts: Column | str) -> Column:
    """The start of the hour of a ``timestamp_ntz``."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def week_end(day: Column | str) -> Column:
    """The Sunday that ends the Monday-to-Sunday week of a date."""
    d = _col(day)
    return F.date_add(d, 6 - F.weekday(d))


def year_end(day: Column | str) -> Column:
    """December 31 of the year of a date."""
    d = _col(day)
    return F.make_date(F.year(d), F.lit(12), F.lit(31))


def _bucket_for(unit: str, ts: Column) -> Column:
    d = F.to_date(ts)
    if unit == "Hour":
        return hour_start(ts)
    if unit == "Day":
        return day_start(d)
    if unit == "Week":
        return day_start(week_end(d))
    if unit == "Month":
        return day_start(F.last_day(d))
    if unit == "Year":
        return day_start(year_end(d))
    raise ValueError(f"unknown time unit {unit!r}; expected Hour, Day, Week, Month or Year")


def time_bucket(ts: Column | str, unit: str | Column) -> Column:
    """Bucket label of a ``timestamp_ntz`` for a time unit.

    Hour and Day are labelled by their start.  Week, Month and Year are
    labelled by their last day at 00:00, so a label can fall after the last
    row it covers.  ``unit`` is a Python string, or a string column when each
    row carries its own unit (batches of saved requests); an unknown unit then
    gives null.
    """
    t = _col(ts)
    if isinstance(unit, str):
        return _bucket_for(unit, t)
    u = _col(unit)
    expr = None
    for name in ("Hour", "Day", "Week", "Month", "Year"):
        branch = _bucket_for(name, t)
        expr = F.when(u == name, branch) if expr is None else expr.when(u == name, branch)
    return expr


def bucket_days(bucket: Column, unit: Column) -> tuple[Column, Column]:
    """First and last day that a bucket covers, from its label (see :func:`time_bucket`)."""
    last = F.to_date(bucket)
    first = F.when(unit == "Week", F.date_sub(last, 6)).when(unit == "Month", F.trunc(last, "month")).when(unit == "Year", F.trunc(last, "year"))
    return F.coalesce(first, last), last


def epoch_millis(day: Column | str) -> Column:
    """Milliseconds from 1970-01-01 00:00 UTC to a date at 00:00 UTC."""
    return F.unix_date(_col(day)).cast("long") * F.lit(86_400_000)


def ntz_text(ts: Column | str) -> Column:
    """A ``timestamp_ntz`` as ``YYYY-MM-DD HH:MM:SS`` (fractions dropped)."""
    t = _col(ts)
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t),
    )


# Three-letter English month abbreviations, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def date_label(day: Column | str) -> Column:
    """A date as the dashboard labels it, ``Mar 01, 2022``, built from its parts (no zone, no locale)."""
    d = _col(day)
    return F.concat(
        F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.month(d)),
        F.lit(" "), F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
        F.lit(", "), F.lpad(F.year(d).cast("string"), 4, "0"),
    )


# English names, Monday first, of the weekdays, and of the months from January.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def weekday_name(day: Column | str) -> Column:
    """English weekday name of a date, independent of the JVM locale."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.weekday(_col(day)) + 1)


def month_name(day: Column | str) -> Column:
    """English month name of a date, independent of the JVM locale."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(_col(day)))


_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_day_text(text: Column | str) -> Column:
    """Day text written exactly ``YYYY-MM-DD`` as a date; null for anything else.

    Impossible dates such as ``2019-02-30`` and other spellings
    (``2021/03/15``, `` 2021-03-15``, ``N/A``) give null.
    """
    t = _col(text)
    return F.when(t.rlike(_DAY_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def ntz_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a ``timestamp_ntz``, without any zone."""
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("long") * F.lit(86_400)
        + F.hour(t) * F.lit(3_600) + F.minute(t) * F.lit(60) + F.second(t)
    )


def calendar_parts(ts: Column | str) -> list[Column]:
    """Date, hour, weekday (0 = Monday), month, year and English names of a ``timestamp_ntz``."""
    t = _col(ts)
    day = F.to_date(t)
    return [
        day.alias("day"),
        F.hour(t).cast("int").alias("hour"),
        F.weekday(day).cast("int").alias("day_of_week"),
        F.month(day).cast("int").alias("month"),
        F.year(day).cast("int").alias("year"),
        weekday_name(day).alias("day_name"),
        month_name(day).alias("month_name"),
    ]
