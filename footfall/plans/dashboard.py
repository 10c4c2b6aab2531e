"""Dashboard jobs for one selection, over a folder of tables.

Each job takes a Spark session and the folder holding the tables
(``signal_sites``, ``ped_hourly``, ``ped_daily``, ...) and returns a lazy
DataFrame.  Selection parameters are keyword arguments; their defaults are
an example selection: the sites of Bristlecone county from March to August
2022 for the hourly feed, and the sites of Juniper and Larkspur City from
2019 to 2021 for the daily feed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.numbers import coerce_numeric as coerce_numeric_col
from footfall.functions.numbers import decimal_text, integer_text
from footfall.functions.time import day_end, ntz_literal
from footfall.operators import geo, profiles, selection, series, stats
from footfall.schema import RECENT, REPORT_REQUESTS, Selection
from footfall.sources.storage import reliable_checkpoint
from footfall.sources.tables import tables_of

COUNTY = "Bristlecone"
START = _dt.date(2022, 3, 1)
END = _dt.date(2022, 8, 31)
HISTORICAL_AREAS = ("Juniper", "Larkspur City")
HISTORICAL_START = _dt.date(2019, 1, 1)
HISTORICAL_END = _dt.date(2021, 12, 31)


def selected_sites(spark: SparkSession, folder: str, county: str = COUNTY) -> DataFrame:
    """Catalog rows of the selected county."""
    return selection.sites_in_county(tables_of(spark, folder).sites, county)


def selected_rows(
    spark: SparkSession,
    folder: str,
    county: str = COUNTY,
    start: _dt.date | None = START,
    end: _dt.date | None = END,
    phase: int | None = None,
) -> DataFrame:
    """Hourly rows of the selected county's sites, dates (both included) and phase."""
    t = tables_of(spark, folder)
    rows = t.hourly_at(selection.sites_in_county(t.sites, county), start, end)
    return selection.filter_counts(rows, None, start, end, phase)


def selected_spans(spark: SparkSession, folder: str, county: str = COUNTY) -> DataFrame:
    """When the county's sites have hourly rows, by signal and phase, from the day summary where one is kept."""
    t = tables_of(spark, folder)
    return selection.counts_for_sites(t.hourly_spans(), selection.sites_in_county(t.sites, county))


def historical_rows(
    spark: SparkSession,
    folder: str,
    areas: Sequence[str] = HISTORICAL_AREAS,
    start: _dt.date | None = HISTORICAL_START,
    end: _dt.date | None = HISTORICAL_END,
) -> DataFrame:
    """Daily rows (usable day text) of the sites in the named cities or counties."""
    t = tables_of(spark, folder)
    return selection.counts_for_sites(t.daily(start, end), selection.sites_in_areas(t.sites, areas))


# Selection and filters ---------------------------------------------------------------


def counts_for_sites(spark: SparkSession, folder: str, county: str = COUNTY) -> DataFrame:
    """Hourly rows, as stored, of the county's sites (addresses listed twice never double rows)."""
    t = tables_of(spark, folder)
    return selection.counts_for_sites(t.hourly_raw, selection.sites_in_county(t.sites, county))


def filter_counts(spark: SparkSession, folder: str, county: str = COUNTY,
                  start: _dt.date = START, end: _dt.date = _dt.date(2022, 3, 31), phase: int | None = 4) -> DataFrame:
    """Hourly rows of the county's sites in March 2022 (both ends included), phase 4."""
    return selected_rows(spark, folder, county, start, end, phase)


def time_extent(spark: SparkSession, folder: str, county: str = COUNTY) -> DataFrame:
    """First and last hour of the county's sites, at any time and phase."""
    return selection.time_extent(selected_spans(spark, folder, county))


def distinct_signals(spark: SparkSession, folder: str, county: str = COUNTY) -> DataFrame:
    """Signal ids with hourly rows at the county's sites."""
    return selection.distinct_signals(selected_spans(spark, folder, county))


def phase_options(spark: SparkSession, folder: str, county: str = COUNTY) -> DataFrame:
    """Phase choices for the county's sites: All, then each phase present in numeric order."""
    return selection.phase_options(selected_spans(spark, folder, county))


def sites_in_areas(spark: SparkSession, folder: str, areas: Sequence[str] = ("Juniper", "Copper Flats")) -> DataFrame:
    """Catalog rows whose city or county is one of the areas."""
    return selection.sites_in_areas(tables_of(spark, folder).sites, areas)


def search_sites(spark: SparkSession, folder: str, q: str = "UNION DEPOT") -> DataFrame:
    """Catalog addresses starting with the typed text, ignoring case."""
    return selection.search_sites(tables_of(spark, folder).sites, q)


def area_options(spark: SparkSession, folder: str) -> DataFrame:
    """Area choices: All, then the city and county names of the catalog."""
    return selection.area_options(tables_of(spark, folder).sites)


def sites_extent(spark: SparkSession, folder: str, areas: Sequence[str] = ("Bristlecone", "Saltbrush")) -> DataFrame:
    """Centre and bounding box of the catalog rows in the areas."""
    return selection.sites_extent(selection.sites_in_areas(tables_of(spark, folder).sites, areas))


# Series and tables -------------------------------------------------------------------


def time_series(spark: SparkSession, folder: str, unit: str = "Week") -> DataFrame:
    """Weekly rounded volume per signal and address of the selection."""
    return series.time_series(selected_rows(spark, folder), unit)


def time_series_historical(spark: SparkSession, folder: str, unit: str = "Month") -> DataFrame:
    """Monthly rounded volume per signal and address from the daily feed."""
    return series.time_series(historical_rows(spark, folder), unit)


def site_table(spark: SparkSession, folder: str, unit: str = "Day", phase: int | None = 4) -> DataFrame:
    """Daily volume per address for phase 4 with the site's signal, city and position."""
    rows = selected_rows(spark, folder, phase=phase)
    return series.site_table(rows, unit, phase)


def all_phase_site_table(spark: SparkSession, folder: str, unit: str = "Day") -> DataFrame:
    """The site table over all phases (no phase column)."""
    return series.site_table(selected_rows(spark, folder), unit, None)


def display_table(spark: SparkSession, folder: str, unit: str = "Hour", phase: int | None = None) -> DataFrame:
    """The raw-data table as shown: hourly rows per address, formatted time, no address."""
    rows = selected_rows(spark, folder, phase=phase)
    return series.display_table(series.site_table(rows, unit, phase))


def totals_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded total volume per signal of the selection."""
    return series.totals_by_site(selected_rows(spark, folder))


def share_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Each signal's share of the selection's rounded totals."""
    return series.share_by_site(series.totals_by_site(selected_rows(spark, folder)))


def pivot_time_series(spark: SparkSession, folder: str, unit: str = "Day") -> DataFrame:
    """The all-phase site table with one row per day and one column per signal id."""
    return series.pivot_time_series(all_phase_site_table(spark, folder, unit))


def trailing_range(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """The hourly series of the selection cut to its last seven days."""
    spans = selected_spans(spark, folder).where((F.col("first_ts") >= ntz_literal(START)) & (F.col("last_ts") <= day_end(F.lit(END))))
    return series.time_series(series.trailing_rows(selected_rows(spark, folder), spans, days), "Hour")


def dense_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One (unrounded) total per calendar day of the daily-feed selection, 0 for empty days."""
    return series.dense_daily_totals(historical_rows(spark, folder))


def headline_metrics(spark: SparkSession, folder: str, county: str = COUNTY,
                     start: _dt.date = START, end: _dt.date = END) -> DataFrame:
    """Headline total and number of sites with data (dates and phase ignored), with date labels."""
    return series.headline_metrics(selected_rows(spark, folder, county, None, None), start, end)


# Profiles ----------------------------------------------------------------------------


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean network volume per hour of day over the selection."""
    return profiles.hour_of_day_profile(selected_rows(spark, folder))


def day_of_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily network volume per weekday over the selection."""
    return profiles.day_of_week_profile(selected_rows(spark, folder))


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean network volume per weekday and hour over the selection."""
    return profiles.weekday_hour_profile(selected_rows(spark, folder))


def month_of_year_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily volume per calendar month of the daily-feed selection, empty days as 0."""
    return profiles.month_of_year_profile(historical_rows(spark, folder))


def avg_daily_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily volume per signal over its days with data (not rounded)."""
    return profiles.avg_daily_by_site(selected_rows(spark, folder))


# Statistics --------------------------------------------------------------------------


def describe_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of each signal's daily volumes in the all-phase site table."""
    return stats.describe_by_site(all_phase_site_table(spark, folder))


def box_plot_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot quartiles, whiskers and outliers of each signal's daily volumes."""
    return stats.box_plot_stats(all_phase_site_table(spark, folder))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Signal ids and volumes of the all-phase site table written as text and parsed back."""
    rows = all_phase_site_table(spark, folder)
    texts = rows.select(
        "address", "ts",
        integer_text("signal_id").alias("signal_text"),
        decimal_text("volume").alias("volume_text"),
    )
    return texts.select(
        "*",
        coerce_numeric_col("signal_text").alias("signal_value"),
        coerce_numeric_col("volume_text").alias("volume_value"),
    )


# Map ---------------------------------------------------------------------------------


def filter_map_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rows the activity map shows for the selection (non-negative phases)."""
    t = tables_of(spark, folder)
    return geo.filter_map_rows(t.hourly(START, END), selection.sites_in_county(t.sites, COUNTY), START, END)


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded volume per position, address, city, signal and hour of the map rows."""
    return geo.map_points(filter_map_rows(spark, folder))


def map_center(spark: SparkSession, folder: str) -> DataFrame:
    """Mean position over the map points."""
    return geo.map_center(map_points(spark, folder))


def hex_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Map points binned into 50 m hexagons around (39.5, -111.5)."""
    return geo.hex_bins(map_points(spark, folder))


def quantile_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Six equal-frequency classes of the hexagon cells by volume."""
    return geo.quantile_classes(hex_bins(spark, folder))


def map_time_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Per-signal totals in one-day frames sliding by six hours from the start date."""
    return geo.map_time_frames(map_points(spark, folder), START)


def network_map_points(spark: SparkSession, folder: str) -> DataFrame:
    """Map points of every catalog address over the whole hourly feed (phase >= 0)."""
    t = tables_of(spark, folder)
    return geo.map_points(geo.filter_map_rows(t.hourly(), t.sites, None, None))


def approx_quantile_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Six classes of network-wide hexagon cells with approximate cut points."""
    return geo.approx_quantile_classes(geo.hex_bins(network_map_points(spark, folder)))


def sites_in_polygon(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog addresses strictly inside each study area's outer ring."""
    t = tables_of(spark, folder)
    return geo.sites_in_polygon(t.study_areas, t.sites)


# CSV downloads -----------------------------------------------------------------------


def csv_download_tables(spark: SparkSession, folder: str) -> dict[str, tuple[DataFrame, list[str]]]:
    """The nine downloads of the selection at unit Day, each with its sort keys."""
    # Nine downloads share the selected rows and the site table: each is
    # computed once and kept through a reliable checkpoint.
    rows = reliable_checkpoint(selected_rows(spark, folder))
    site_rows = reliable_checkpoint(series.site_table(rows, "Day", None))
    described = stats.describe_by_site(site_rows)
    return {
        "raw_data.csv": (series.display_table(site_rows), ["ts", "signal_id"]),
        "time_series.csv": (series.pivot_time_series(site_rows), ["ts"]),
        "descriptive_stats.csv": (described, ["signal_id"]),
        "box_plot_data.csv": (described, ["signal_id"]),
        "totals_by_site.csv": (series.totals_by_site(rows), ["signal_id"]),
        "hour_of_day_profile.csv": (profiles.hour_of_day_profile(rows), ["hour"]),
        "day_of_week_profile.csv": (profiles.day_of_week_profile(rows), ["day_of_week"]),
        "month_of_year_profile.csv": (profiles.month_of_year_profile(rows), ["month"]),
        "avg_daily_by_site.csv": (profiles.avg_daily_by_site(rows), ["signal_id"]),
    }


def csv_downloads(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the nine CSV downloads and list them with header and number of data lines.

    ``out`` defaults to a new folder under the session's checkpoint folder.
    """
    from footfall.sources.sinks import write_csv
    from footfall.sources.storage import new_work_dir

    from footfall.plans.parallel import run_all

    out = out or new_work_dir(spark, "downloads")
    tables = csv_download_tables(spark, folder)
    # The nine files are independent; their writes run side by side.
    written = run_all([
        (lambda n=name, f=frame, o=order: write_csv(f, f"{out}/{n}", o))
        for name, (frame, order) in tables.items()
    ])
    listing = [(name, ",".join(frame.columns), rows) for (name, (frame, _)), rows in zip(tables.items(), written)]
    return spark.createDataFrame(listing, "file string, header string, rows bigint")


def report(spark: SparkSession, folder: str, sel: Selection, out: str | None = None,
           request_id: int = 0) -> DataFrame:
    """Write the report of one selection (see :func:`footfall.plans.requests.write_report_bundle`).

    The selection becomes a one-row request table, so a single report and a
    batch of saved requests run the same plan.
    """
    import datetime as dt

    from footfall.plans.requests import write_report_bundle
    from footfall.sources.storage import new_work_dir

    sel.validate()
    t = tables_of(spark, folder)
    bounds = t.hourly() if sel.dataset == RECENT else t.daily()
    start, end = sel.start, sel.end
    if start is None or end is None:
        first, last = bounds.agg(F.min("ts"), F.max("ts")).first()
        start = start or (first.date() if first else dt.date.min)
        end = end or (last.date() if last else dt.date.min)
    requests = spark.createDataFrame(
        [(request_id, None, sel.dataset, list(sel.areas), list(sel.addresses), None, None, None,
          start, end, sel.phase, sel.unit)],
        schema=REPORT_REQUESTS,
    )
    if sel.click or sel.ring:
        chosen = selection.resolve_selection(t.sites, sel.areas, None, sel.click, sel.ring)
        requests = requests.withColumn("addresses", chosen.select(F.collect_list("address")).scalar())
    out = out or new_work_dir(spark, "report")
    return write_report_bundle(requests, t.sites, t.hourly(), t.daily(), out)
