"""Batch runs of saved report requests.

All valid requests are answered by one plan: the requests and the addresses
they select form a small target table that is joined to both feeds at once,
and every result operator groups by ``request_id`` in addition to its own
keys.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import compact_number, exact_volume
from footfall.functions.time import bucket_days, time_bucket
from footfall.operators import geo, profiles, readings, running, series, stats
from footfall.operators.requests import places, request_parameters, selected_places, valid_requests
from footfall.plans.parallel import run_all
from footfall.schema import ALL, HISTORICAL, RECENT, TIME_UNITS
from footfall.sources.storage import stored

KEY = ["request_id"]

#: Origin of the activity map's hexagon grid (latitude, longitude) and the cells' circumradius.
MAP_ORIGIN = (39.5, -111.5)
MAP_CELL_RADIUS_M = 50.0

#: Hourly readings that one task sums for several phase choices, in some hundred MB of memory.
READINGS_PER_TASK = 500_000

#: Report sections in order, per dataset.
RECENT_SECTIONS = (
    "avg_daily_by_site", "hour_of_day_profile", "day_of_week_profile", "month_of_year_profile",
    "totals_by_site", "time_series", "box_plot_stats",
)
HISTORICAL_SECTIONS = tuple(s for s in RECENT_SECTIONS if s != "hour_of_day_profile")


def request_targets(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Valid requests joined to the addresses they select, with their run parameters."""
    return asked_places(requests, sites).join(places(sites), "place").drop("place", "phase_choice")


def asked_places(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Valid requests with their run parameters, one row for each place they select (see :func:`places`).

    ``phase_choice`` is ``All`` or the phase number as text.
    """
    valid = valid_requests(requests)
    choice = F.when(F.col("all_phases"), ALL).otherwise(F.col("phase_n").cast("string"))
    return selected_places(valid, sites).join(request_parameters(valid), "request_id").withColumn("phase_choice", choice)


def stored_places(requests: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`asked_places`, and the addresses of these places per ``dataset``, both stored.

    Together they say which request selects which address, but their sizes
    grow with the requests and the catalog, not with the product of both.
    """
    asked = stored(asked_places(requests, sites), "asked-places")
    return asked, stored(asked.select("dataset", "place").distinct().join(places(sites), "place"), "places")


def for_requests(rows: DataFrame, members: DataFrame, asked: DataFrame, *same: str) -> DataFrame:
    """Rows by ``dataset`` and ``address`` for every request that selects the address and agrees in the columns ``same``."""
    return rows.join(members, ["dataset", "address"]).join(asked, ["dataset", "place", *same]).drop("place")


def with_copies(requests: DataFrame) -> DataFrame:
    """Valid requests with ``answered_as``: the lowest id among those that ask for the same."""
    content = [c for c in requests.columns if c not in ("request_id", "submitted_at")]
    return valid_requests(requests).withColumn("answered_as", F.min("request_id").over(Window.partitionBy(*content)))


def for_every_copy(answers: DataFrame, asked: DataFrame) -> DataFrame:
    """Rows answered for distinct requests, given under the id of every equal request in ``asked``."""
    ids = asked.select(F.col("request_id").alias("_id"), "answered_as")
    own = [F.col("_id").alias("request_id"), *[c for c in answers.columns if c != "request_id"]]
    return answers.join(ids, answers["request_id"] == ids["answered_as"]).select(*own)


def computed_once(answer: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a batch job on distinct requests only and report its rows under every equal request."""

    @functools.wraps(answer)
    def run(requests: DataFrame, *tables: DataFrame) -> DataFrame:
        asked = with_copies(requests)
        distinct = asked.where(F.col("request_id") == F.col("answered_as")).drop("answered_as")
        return for_every_copy(answer(distinct, *tables), asked)

    return run


def date_bounds(requests: DataFrame) -> dict[str, tuple[_dt.date, _dt.date]]:
    """First and last day that the valid requests of each dataset ask for, to bound the scans of the feeds."""
    spans = valid_requests(requests).groupBy("dataset").agg(F.min("start_date"), F.max("end_date")).collect()
    return {dataset: (start, end) for dataset, start, end in spans}


def materialised_targets(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """:func:`request_targets` written once under the checkpoint folder and read back.

    As a stored table it has a known size in bytes, by which Spark decides
    whether to broadcast it to the feeds.
    """
    return stored(request_targets(requests, sites), "targets")


def both_feeds(hourly: DataFrame, daily: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """The two feeds as one table tagged by ``dataset`` (the daily feed has no phase)."""
    cols = ["signal_id", "address", "ts", "phase", "volume", *attributes]
    return (
        hourly.select(F.lit(RECENT).alias("dataset"), *cols)
        .unionByName(daily.select(F.lit(HISTORICAL).alias("dataset"), *cols))
    )


def requested(feed: DataFrame, targets: DataFrame) -> DataFrame:
    """Feed rows at addresses that any request selects."""
    return feed.join(targets.select("dataset", "address").distinct(), ["dataset", "address"], "left_semi")


def per_day(feed: DataFrame) -> DataFrame:
    """Both feeds summed per signal, address, phase and day, keeping each day's earliest time as ``ts``.

    Requests cover whole days, so only those that need hours have to meet the
    raw rows.  City and position, where the feed has them, stay apart.
    """
    keys = [c for c in feed.columns if c not in ("ts", "volume")]
    return (
        feed.groupBy(*keys, F.to_date("ts").alias("_day"))
        .agg(F.min("ts").alias("ts"), F.sum(exact_volume("volume")).alias("volume")).drop("_day")
    )


def rows_at_unit(targets: DataFrame, feed: DataFrame, by_day: DataFrame | None = None) -> DataFrame:
    """Request rows as fine as each request's unit needs: raw rows for Hour, daily sums for the others.

    ``by_day`` holds the daily sums of every request when they are already at hand.
    """
    by_day = request_rows(targets, per_day(feed)) if by_day is None else by_day
    hours = request_rows(targets.where(F.col("time_unit") == "Hour"), feed)
    days = by_day.where(F.col("time_unit") != "Hour")
    return hours.withColumn("volume", exact_volume("volume").cast("decimal(38,6)")).unionByName(days)


def request_rows(targets: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed rows of each request: its addresses, dates and phase.

    The target table holds requests times their addresses.  While it is small
    in bytes Spark broadcasts it, so the feed is read once and not shuffled
    for the join; aggregates that follow combine map-side before their own
    shuffle.
    """
    joined = feed.join(targets, ["dataset", "address"])
    return joined.where(
        (F.col("ts") >= F.col("start_ts"))
        & (F.col("ts") < F.col("end_excl"))
        & (F.col("all_phases") | (F.col("phase") == F.col("phase_n")))
    ).select("request_id", "dataset", "time_unit", "signal_id", "address", "ts", "phase", "volume",
             *[c for c in ("city", "lat", "lon") if c in feed.columns])


def totals_within(asked: DataFrame, members: DataFrame, totals: DataFrame) -> DataFrame:
    """Rounded total per request and signal, each the difference of two lookups in running totals per ``dataset``."""
    wanted = asked.select("request_id", "dataset", "place", "start_date", "end_date", "all_phases", "phase_n")
    chosen = for_requests(totals, members, wanted).where(F.col("all_phases") | (F.col("phase") == F.col("phase_n")))
    return series.totals_by_site(running.within(chosen, F.col("start_date"), F.col("end_date")), KEY)


@computed_once
def request_site_totals(requests: DataFrame, sites: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Rounded total volume per valid request and signal over its sites, dates and phase."""
    asked, members = stored_places(requests, sites)
    summary = running.day_summary(requested(both_feeds(hourly, daily), members), ["dataset"])
    return totals_within(asked, members, running.running_totals(summary, ["dataset"]))


@computed_once
def request_site_totals_from_days(requests: DataFrame, sites: DataFrame, hourly_days: DataFrame, daily: DataFrame) -> DataFrame:
    """:func:`request_site_totals` from the hourly feed's day summary instead of the feed."""
    asked, members = stored_places(requests, sites)
    summary = hourly_days.withColumn("dataset", F.lit(RECENT)).unionByName(running.day_summary(daily.withColumn("dataset", F.lit(HISTORICAL)), ["dataset"]))
    return totals_within(asked, members, running.running_totals(requested(summary, members), ["dataset"]))


def whole_buckets(feed: DataFrame, days: DataFrame, asked: DataFrame, members: DataFrame, table: Callable[..., DataFrame]) -> DataFrame:
    """``table`` of all rows at once for each phase choice and unit that is asked for.

    ``days`` is the feed :func:`per_day`; only Hour needs the feed itself, at
    the addresses that are asked for by the hour.  The rows of an address and
    day are moved together as lists of readings, and what is grouped
    afterwards stays where it is.
    """
    kinds = ["dataset", "phase_choice", "time_unit"]

    def choices(rows: DataFrame) -> DataFrame:
        either = F.explode(F.array(F.lit(ALL), F.col("phase").cast("string")))
        return rows.withColumn("phase_choice", either).join(asked.select(*kinds).distinct(), kinds, "left_semi")

    hourly = members.join(asked.where(F.col("time_unit") == "Hour").select("dataset", "place").distinct(), ["dataset", "place"], "left_semi")
    series_of = ["dataset", "address", "signal_id", "phase"]
    lists = requested(feed, hourly).groupBy(*series_of, F.to_date("ts").alias("day")).agg(F.collect_list(F.struct("ts", "volume")).alias("readings"))
    # Lists are small when moved and large when opened, so the number of rows says how many tasks to deal them to.
    tasks = max(int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions")), feed.where(F.col("dataset") == RECENT).count() // READINGS_PER_TASK)
    hours = lists.repartition(tasks, "dataset", "address", "day").select(*series_of, "day", F.lit("Hour").alias("time_unit"), F.inline("readings"))
    longer = days.withColumn("time_unit", F.explode(F.array(*[F.lit(u) for u in TIME_UNITS if u != "Hour"])))
    by_hour = table(choices(hours), F.col("time_unit"), keys=[*kinds, "day"]).drop("day")
    return by_hour.unionByName(table(choices(longer), F.col("time_unit"), keys=kinds))


def at_own_unit(asked: DataFrame, members: DataFrame, feed: DataFrame, table: Callable[..., DataFrame]) -> DataFrame:
    """``table`` (:func:`series.time_series` or :func:`series.site_table`) of every request's rows at its own unit.

    Buckets that lie within a request's dates are the same for every request,
    so they are summed once and handed out.  Only the first and the last
    bucket of a request can be cut by its dates; these are summed for it.
    """
    days = per_day(feed)
    start, end = F.col("start_date"), F.col("end_date")
    bounds = asked.select("request_id", "dataset", "place", "phase_choice", "time_unit", "start_date", "end_date")
    first, last = bucket_days(F.col("ts"), F.col("time_unit"))
    whole = for_requests(whole_buckets(feed, days, asked, members, table), members, bounds, "phase_choice", "time_unit").where((first >= start) & (last <= end))

    day = F.to_date("ts")
    first, last = bucket_days(time_bucket("ts", F.col("time_unit")), F.col("time_unit"))
    cut = for_requests(days, members, bounds.where(~F.col("time_unit").isin("Hour", "Day"))).where(
        day.between(start, end) & ((first < start) | (last > end))
        & ((F.col("phase_choice") == ALL) | (F.col("phase").cast("string") == F.col("phase_choice")))
    )
    ends = table(cut, F.col("time_unit"), keys=KEY)
    return whole.select(*ends.columns).unionByName(ends)


def request_time_series(requests: DataFrame, sites: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Rounded volume per valid request, signal, address and bucket of the request's unit."""
    asked, members = stored_places(requests, sites)
    return at_own_unit(asked, members, requested(both_feeds(hourly, daily), members), series.time_series)


@computed_once
def request_box_plot_stats(requests: DataFrame, sites: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Box-plot figures per valid request and signal, over the request's site table at its own unit."""
    asked, members = stored_places(requests, sites)
    rows = at_own_unit(asked, members, requested(both_feeds(hourly, daily), members), series.site_table)
    # The table's quartiles and its outliers are two passes over the same result, which need no more than this.
    site_rows = stored(rows.select(*KEY, "signal_id", "volume"), "site-rows")
    return stats.box_plot_stats(site_rows, KEY)


def map_cells_per_day(lists: DataFrame, asked: DataFrame, parts: int = 1) -> DataFrame:
    """Map points counted and summed per address, hexagon cell and day, for the phase choices in ``asked``.

    ``lists`` holds both feeds as :func:`readings.gathered`.

    With ``parts``, a day of hourly rows is told apart by equal parts,
    numbered from 0 in ``part``; daily rows are in part 0.

    An hourly row counts under its own phase and, unless that is negative,
    under All; the daily feed has only All.  ``_last`` marks rows in a day's
    last microsecond, which a map ending that day leaves out.

    A site's times within a part of a day are one row with a bit for each
    hour.  The rows of a cell stay together from then on, so what is grouped
    by cell afterwards doesn't have to be moved again.
    """
    recent = F.col("dataset") == RECENT
    q, r = geo.hex_cell(F.col("lat"), F.col("lon"), *MAP_ORIGIN, MAP_CELL_RADIUS_M)
    site = list(readings.SITE)
    # Times off the hour are points of their own.
    slot = {
        "day": F.col("day"), "part": F.when(recent, F.floor(F.col("hour") * parts / 24)).otherwise(0),
        "_last": (F.col("hour") == 23) & (F.col("past") == 3_600_000_000 - 1), "past": F.col("past"),
    }
    present = F.call_function("shiftleft", F.lit(1), F.col("hour").cast("int"))
    per_phase = (
        readings.opened(lists.repartition("address", "signal_id", "month"))
        .groupBy(*site, "phase", "month", *[c.alias(name) for name, c in slot.items()])
        .agg(F.bit_or(present).alias("hours"), F.sum(exact_volume("volume")).alias("volume"))
        .drop("month").withColumns({"q": q, "r": r}).repartition("q", "r")
    )
    own, every = F.col("phase").cast("string"), F.lit(ALL)
    choices = F.when(recent, F.array(own, F.when(F.col("phase") >= 0, every))).otherwise(F.array(every))
    chosen = per_phase.select("*", F.explode(choices).alias("phase_choice")).join(
        asked.select("dataset", "address", "phase_choice").distinct(), ["dataset", "address", "phase_choice"], "left_semi"
    )
    per_signal = chosen.groupBy(*site, "phase_choice", "q", "r", *slot).agg(F.bit_or("hours").alias("hours"), F.sum("volume").alias("volume"))
    return per_signal.groupBy("dataset", "address", "phase_choice", "q", "r", "day", "part", "_last").agg(
        F.sum(F.bit_count("hours")).alias("points"), F.sum("volume").alias("volume")
    )


def _shown_on_maps(requests: DataFrame, sites: DataFrame, hourly: DataFrame, daily: DataFrame, parts: int = 1) -> DataFrame:
    """What each request's activity map shows: sums per hexagon cell and day, or part of a day."""
    asked, members = stored_places(requests, sites)
    wanted = asked.select("request_id", "dataset", "place", "start_date", "end_date", "phase_choice")
    choices = members.join(wanted.select("dataset", "place", "phase_choice").distinct(), ["dataset", "place"])
    located = both_feeds(hourly, daily, ["city", "lat", "lon"]).dropna(subset=["lat", "lon", "address", "city"])
    cells = map_cells_per_day(requested(readings.gathered(located), members), choices, parts)
    return for_requests(cells, members, wanted, "phase_choice").where(
        (F.col("day") >= F.col("start_date"))
        & ((F.col("day") < F.col("end_date")) | ((F.col("day") == F.col("end_date")) & ~F.col("_last")))
    )


@computed_once
def request_activity_maps(requests: DataFrame, sites: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Hexagon cells of every valid request's activity map, with volumes and six colour classes.

    A cell's class counts the sixths of the request's cells, ordered by
    volume, that lie at or below it; equal volumes share a class.
    """
    volume = F.coalesce(F.sum("volume"), F.lit(0).cast("decimal(38,6)"))
    summed = _shown_on_maps(requests, sites, hourly, daily).groupBy("request_id", "q", "r").agg(F.sum("points").alias("points"), volume.alias("_exact"))
    whole = Window.partitionBy("request_id")
    at_or_below = F.count(F.lit(1)).over(whole.orderBy("_exact").rangeBetween(Window.unboundedPreceding, 0))
    n = F.count(F.lit(1)).over(whole)
    # 6 * (m - 1) >= k * (n - 1) for k = 1 to 5; a lone cell meets all five.
    sixths = F.when(n == 1, F.lit(5)).otherwise(F.least(F.lit(5), F.floor(6 * (at_or_below - 1) / (n - 1))))
    return summed.select(
        "request_id", "q", "r", "points", F.col("_exact").cast("double").alias("volume"),
        (F.col("_exact").cast("double") / F.col("points")).alias("mean_volume"), sixths.cast("int").alias("class"),
    )


@computed_once
def request_map_animations(requests: DataFrame, sites: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Volume per hexagon cell in each frame that a valid request's activity map plays through.

    A frame covers a day.  The next one starts six hours later on recent
    data, so a point shows in up to four frames, and a day later on
    historical data.
    """
    steps = 4
    shown = _shown_on_maps(requests, sites, hourly, daily, steps)
    recent = F.col("dataset") == RECENT
    passed = F.datediff("day", "start_date")
    latest = F.when(recent, passed * steps + F.col("part")).otherwise(passed)
    first = F.when(recent, F.greatest(latest - (steps - 1), F.lit(0))).otherwise(latest)
    per_slot = shown.groupBy("request_id", "dataset", "start_date", first.alias("first"), latest.alias("latest"), "q", "r").agg(
        F.sum("points").alias("points"), F.sum("volume").alias("volume")
    )
    frames = per_slot.withColumn("k", F.explode(F.sequence("first", "latest")))
    start = F.timestamp_add("HOUR", F.col("k") * F.when(recent, 24 // steps).otherwise(24), F.col("start_date").cast("timestamp_ntz"))
    return frames.groupBy("request_id", start.alias("frame_start"), "q", "r").agg(
        F.sum("points").alias("points"), F.coalesce(F.sum("volume"), F.lit(0)).cast("double").alias("volume")
    )


@computed_once
def request_headlines(requests: DataFrame, sites: DataFrame, hourly: DataFrame, daily_any_text: DataFrame) -> DataFrame:
    """Headline total and number of sites with data per valid request, raw and compact.

    Dates and phase are ignored, as the headline does; the daily feed is
    taken with any day text.  Feeds are summed per address and then per
    place, so no request meets the single addresses of an area.
    """
    asked, members = stored_places(requests, sites)
    per_address = both_feeds_any(hourly, daily_any_text).groupBy("dataset", "address").agg(
        F.sum("volume").alias("volume")
    )
    per_place = per_address.join(members, ["dataset", "address"]).groupBy("dataset", "place").agg(
        F.sum("volume").alias("volume"), F.count("address").alias("sites")
    )
    return per_place.join(asked.select("request_id", "dataset", "place"), ["dataset", "place"]).groupBy("request_id").agg(
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("total"), F.sum("sites").alias("sites"),
    ).select(
        "request_id", "total", "sites",
        compact_number("total").alias("total_label"),
        compact_number("sites", whole=True).alias("sites_label"),
    )


def both_feeds_any(hourly: DataFrame, daily_raw: DataFrame) -> DataFrame:
    """Address and volume of both feeds, the daily one with any day text."""
    return (
        hourly.select(F.lit(RECENT).alias("dataset"), "address", "volume")
        .unionByName(daily_raw.select(F.lit(HISTORICAL).alias("dataset"), "address",
                                      F.when(~F.isnan("volume"), F.col("volume")).alias("volume")))
    )


def report_sections(targets: DataFrame, hourly: DataFrame, daily: DataFrame) -> dict[str, DataFrame]:
    """Every report section for every request in ``targets`` (see :func:`request_targets`), keyed by ``request_id``.

    A request's daily sums are stored and, if its unit is Hour, its hours;
    the hour-of-day profile reads the feed itself, so no other raw row is
    copied for a request.  Daily sums are exact and keep the day's earliest
    time as ``ts``, so "first row" choices stay exact.
    """
    feed = requested(both_feeds(hourly, daily), targets)
    by_day = stored(request_rows(targets, per_day(feed)), "request-days")
    by_unit = stored(rows_at_unit(targets, feed, by_day), "request-rows")
    by_hour = request_rows(targets.where(F.col("dataset") == RECENT), feed)
    site_rows = series.site_table(by_unit, F.col("time_unit"), keys=KEY)
    return {
        "avg_daily_by_site": profiles.avg_daily_by_site(by_day, KEY),
        "hour_of_day_profile": profiles.hour_of_day_profile(by_hour, KEY),
        "day_of_week_profile": profiles.day_of_week_profile(by_day, KEY),
        "month_of_year_profile": profiles.month_of_year_profile(by_day, KEY),
        "totals_by_site": series.totals_by_site(by_day, KEY),
        "time_series": series.time_series(by_unit, F.col("time_unit"), KEY),
        "box_plot_stats": stats.box_plot_stats(site_rows, KEY),
    }


def section_plan(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Ordered sections of every valid request that selects at least one site."""
    with_sites = valid_requests(requests).join(targets.select("request_id").distinct(), "request_id", "left_semi")
    names = F.when(
        F.col("dataset") == RECENT, F.array(*[F.lit(s) for s in RECENT_SECTIONS])
    ).otherwise(F.array(*[F.lit(s) for s in HISTORICAL_SECTIONS]))
    return with_sites.select("request_id", F.posexplode(names).alias("_pos", "section")).select(
        "request_id", (F.col("_pos") + 1).cast("int").alias("position"), "section"
    )


def write_report_bundle(
    requests: DataFrame,
    sites: DataFrame,
    hourly: DataFrame,
    daily: DataFrame,
    out: str,
) -> DataFrame:
    """Write every valid request's report and return its manifest.

    ``out`` must not exist yet (nothing there is replaced).  Layout under
    ``out``: ``parameters/`` (the valid requests, one folder per
    ``request_id``), ``rejected/`` (invalid requests with their reasons),
    ``sections/<name>/request_id=<id>/`` (each section's table per request)
    and ``manifest/`` (request, position, section and row count).  Each
    section is computed once for all requests and written partitioned by
    request, so the number of Spark jobs does not grow with the number of
    requests.
    """
    from footfall.operators.requests import invalid_requests

    spark = requests.sparkSession
    invalid_requests(requests).write.mode("errorifexists").parquet(f"{out}/rejected")
    valid = valid_requests(requests)
    valid.write.mode("errorifexists").partitionBy("request_id").parquet(f"{out}/parameters")
    # The sites of every request are written once and read back: every
    # section and the manifest reuse them without resolving selections again.
    request_targets(requests, sites).write.mode("errorifexists").parquet(f"{out}/sites")
    targets = spark.read.parquet(f"{out}/sites")
    # One of each group of equal requests is computed.
    asked = with_copies(requests)
    distinct = asked.where(F.col("request_id") == F.col("answered_as")).select("request_id")
    sections = report_sections(targets.join(distinct, "request_id", "left_semi"), hourly, daily)

    def write_section(name: str, frame: DataFrame) -> DataFrame:
        # Adaptive execution splits the partition of a request with very many rows.
        (frame.hint("rebalance", "request_id")
         .write.mode("errorifexists").partitionBy("request_id").parquet(f"{out}/sections/{name}"))
        # The declared schema also reads a section that no request has rows in.
        written = spark.read.schema(frame.schema).parquet(f"{out}/sections/{name}")
        return written.groupBy("request_id").agg(F.count(F.lit(1)).alias("rows")).select(
            "request_id", F.lit(name).alias("section"), "rows"
        )

    # The sections are independent; their writes run side by side.
    counts = run_all([
        (lambda n=name, f=frame: write_section(n, for_every_copy(f, asked)))
        for name, frame in sections.items()
    ])
    tallies = counts[0]
    for c in counts[1:]:
        tallies = tallies.unionByName(c)
    manifest = (
        section_plan(requests, targets)
        .join(tallies, ["request_id", "section"], "left")
        .select("request_id", "position", "section", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    )
    manifest.write.mode("errorifexists").parquet(f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest")
