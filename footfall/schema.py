"""Declared schemas of the input tables and the shared column names."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

#: Site catalog: one row per location (repeats and shared addresses happen).
SITES = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

#: Keys of the site catalog's columns in its JSON form.
SITE_KEYS = {"address": "ADDRESS", "city": "CITY", "county": "County", "lat": "LAT", "lon": "LON"}

#: Hourly feed as delivered: ``ts`` is a UTC instant, one row per signal, hour and phase.
HOURLY_RAW = T.StructType(
    [
        T.StructField("signal_id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("phase", T.IntegerType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

#: Live feed: hourly rows with the instant at which each was delivered.
LIVE_RAW = T.StructType([*HOURLY_RAW.fields, T.StructField("delivered_at", T.TimestampType())])

#: Daily feed as delivered: ``ts`` is day text that still has to be parsed.
DAILY_RAW = T.StructType(
    [
        T.StructField("signal_id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("ts", T.StringType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

#: Counts as every operator reads them: ``ts`` is UTC wall clock without a zone.
COUNTS = T.StructType(
    [
        T.StructField("signal_id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("phase", T.IntegerType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

STUDY_AREAS = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField(
            "coordinates",
            T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))),
        ),
        T.StructField("created_at", T.TimestampType()),
    ]
)

REPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("areas", T.ArrayType(T.StringType())),
        T.StructField("addresses", T.ArrayType(T.StringType())),
        T.StructField("click_lat", T.DoubleType()),
        T.StructField("click_lon", T.DoubleType()),
        T.StructField("area_id", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("phase", T.StringType()),
        T.StructField("time_unit", T.StringType()),
    ]
)

COUNT_COLUMNS = [f.name for f in COUNTS.fields]

#: The choice that stands for "every area", "every address" or "every phase".
ALL = "All"

#: Time units a selection can be rolled up by.
TIME_UNITS = ("Hour", "Day", "Week", "Month", "Year")

#: Names of the two count feeds in saved requests.
RECENT = "recent"
HISTORICAL = "historical"


@dataclass(frozen=True)
class Selection:
    """One dashboard selection: which feed, sites, dates, phase and time unit.

    ``areas`` and ``addresses`` may hold ``All``.  A ``click`` (latitude and
    longitude) or a drawn ``ring`` of ``[lon, lat]`` points takes the place
    of ``addresses``.  ``phase`` is ``All`` or ``Phase n``.  :meth:`validate` rejects what the daily feed cannot
    answer (a phase or the Hour unit) and reversed dates.
    """

    dataset: str = RECENT
    areas: tuple[str, ...] = (ALL,)
    addresses: tuple[str, ...] = (ALL,)
    start: _dt.date | None = None
    end: _dt.date | None = None
    phase: str = ALL
    unit: str = "Day"
    click: tuple[float, float] | None = None
    ring: list[list[float]] | None = None
    extra: dict = field(default_factory=dict, compare=False)

    def validate(self) -> "Selection":
        if self.dataset not in (RECENT, HISTORICAL):
            raise ValueError(f"dataset must be {RECENT!r} or {HISTORICAL!r}, got {self.dataset!r}")
        if self.unit not in TIME_UNITS:
            raise ValueError(f"unit must be one of {TIME_UNITS}, got {self.unit!r}")
        if self.dataset == HISTORICAL and self.unit == "Hour":
            raise ValueError("the daily feed has no Hour unit")
        if self.dataset == HISTORICAL and self.phase != ALL:
            raise ValueError("the daily feed has no phases")
        if self.start and self.end and self.end < self.start:
            raise ValueError("end date is before start date")
        return self

    @property
    def phase_number(self) -> int | None:
        from footfall.functions.phases import parse_phase

        return parse_phase(self.phase)
