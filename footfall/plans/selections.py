"""The dashboard's result tables for any selection of the user's own, and for every drawn study area."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.numbers import exact_volume, round_volume, total
from footfall.operators import geo, network, profiles, selection, series, stats
from footfall.plans.requests import both_feeds, per_day
from footfall.schema import RECENT, Selection
from footfall.sources.storage import stored
from footfall.sources.tables import tables_of


def selected_rows(spark: SparkSession, folder: str, sel: Selection) -> DataFrame:
    """Count rows of a selection: its areas with its picks, map click or drawn ring, on its feed, dates and phase."""
    sel.validate()
    t = tables_of(spark, folder)
    picks = None if sel.click or sel.ring else sel.addresses
    sites = selection.resolve_selection(t.sites, sel.areas, picks, sel.click, sel.ring)
    if sel.dataset == RECENT:
        rows = t.hourly_at(sites, sel.start, sel.end)
    else:
        rows = selection.counts_for_sites(t.daily(sel.start, sel.end), sites)
    return selection.filter_counts(rows, None, sel.start, sel.end, sel.phase_number)


def results(spark: SparkSession, folder: str, sel: Selection) -> dict[str, DataFrame]:
    """Every result table of the dashboard for one selection, by name; tables that need hours only on recent data."""
    rows = selected_rows(spark, folder, sel)
    table = series.site_table(rows, sel.unit, sel.phase_number)
    totals = series.totals_by_site(rows)
    shown = geo.filter_map_rows(rows, None, sel.start, sel.end, sel.phase_number, dataset=sel.dataset)
    points = geo.map_points(shown)
    out = {
        "time_series": series.time_series(rows, sel.unit), "site_table": table, "display_table": series.display_table(table),
        "totals_by_site": totals, "share_by_site": series.share_by_site(totals),
        "avg_daily_by_site": profiles.avg_daily_by_site(rows), "day_of_week_profile": profiles.day_of_week_profile(rows),
        "month_of_year_profile": profiles.month_of_year_profile(rows), "describe_by_site": stats.describe_by_site(table),
        "box_plot_stats": stats.box_plot_stats(table), "map_points": points, "hex_bins": geo.hex_bins(points),
    }
    if sel.start:
        out["map_time_frames"] = geo.map_time_frames(points, sel.start, 6 if sel.dataset == RECENT else 24)
    if sel.dataset == RECENT:
        out["hour_of_day_profile"] = profiles.hour_of_day_profile(rows)
        out["weekday_hour_profile"] = profiles.weekday_hour_profile(rows)
    return out


#: What a row of a report section can be told apart by.
SECTION_KEYS = {"signal_id": "bigint", "address": "string", "ts": "timestamp_ntz", "hour": "int", "day_of_week": "int", "month": "int"}


def _area_months(days: DataFrame, inside: DataFrame) -> DataFrame:
    """Per area and dataset, the mean daily volume of each calendar month over all days of the span, empty ones as 0."""
    keys = ["area_id", "dataset"]
    day = F.to_date("ts")
    span = [F.min("first").alias("first"), F.max("last").alias("last")]
    per_address = days.groupBy("dataset", "address", F.month(day).alias("month")).agg(
        F.sum("volume").alias("volume"), F.min(day).alias("first"), F.max(day).alias("last")
    )
    per_month = per_address.join(inside, "address").groupBy(*keys, "month").agg(total().alias("volume"), *span)
    # At most twelve months an area.
    whole = per_month.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("month", "volume"))).alias("volumes"), *span)
    calendar = whole.withColumn("months", F.transform(F.sequence("first", "last"), F.month))
    return calendar.select("*", F.explode(F.array_distinct("months")).alias("month")).select(
        *keys, "month",
        round_volume(F.coalesce(F.try_element_at("volumes", "month"), F.lit(0.0)) / (F.size("months") - F.size(F.array_remove("months", F.col("month"))))).alias("avg_volume"),
    )


def drawn_area_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, averages, profiles and monthly series of every drawn study area, on both feeds.

    Every mean is a total over a number of days, so each address's totals,
    with its days as bits, are copied to the areas that hold it, not its rows.
    """
    t = tables_of(spark, folder)
    inside = stored(geo.sites_in_polygon(t.study_areas, t.sites), "area-sites")
    keys = ["area_id", "dataset"]
    days = stored(per_day(both_feeds(t.hourly(), t.daily()).drop("phase")), "site-days")
    hours = t.hourly().select("address", "ts", exact_volume().alias("volume"))
    by_signal = network.member_day_sums(days, inside, "area_id", ["dataset", "signal_id"])
    weekdays = network.member_day_sums(days.withColumn("day_of_week", F.weekday("ts")), inside, "area_id", ["dataset", "day_of_week"])
    sections = {
        "avg_daily_by_site": by_signal.select(*keys, "signal_id", (F.col("volume").cast("double") / F.col("days")).alias("avg_volume")),
        "hour_of_day_profile": network.member_hour_profile(hours, inside, "area_id").withColumn("dataset", F.lit(RECENT)),
        "day_of_week_profile": weekdays.select(*keys, "day_of_week", round_volume(F.col("volume").cast("double") / F.col("days")).alias("avg_volume")),
        "month_of_year_profile": _area_months(days, inside),
        "totals_by_site": by_signal.select(*keys, "signal_id", round_volume("volume").alias("volume")),
        "time_series": series.time_series(days, "Month", ["dataset"]).join(inside, "address"),
    }

    def long_form(name: str, table: DataFrame) -> DataFrame:
        own = [F.col(c).cast(kind).alias(c) if c in table.columns else F.lit(None).cast(kind).alias(c) for c, kind in SECTION_KEYS.items()]
        value = "volume" if "volume" in table.columns else "avg_volume"
        return table.select(*keys, F.lit(name).alias("section"), *own, F.col(value).cast("double").alias("value"))

    return reduce(DataFrame.unionByName, (long_form(*section) for section in sections.items()))
