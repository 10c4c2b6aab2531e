"""Site selection and count filters: which sites, which rows.

A selection is a DataFrame of addresses, never a Python list collected from
the data, so it scales with the catalog and stays inside one lazy plan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.phases import phase_label
from footfall.functions.time import day_start, ntz_literal
from footfall.schema import ALL


def sites_in_areas(sites: DataFrame, areas: Iterable[str]) -> DataFrame:
    """Catalog rows whose city or county is one of ``areas``.

    Names compare exactly.  ``All`` keeps every row, an empty list none.
    Repeated catalog rows stay repeated.
    """
    areas = list(areas)
    if ALL in areas:
        return sites
    if not areas:
        return sites.limit(0)
    return sites.where(F.col("city").isin(areas) | F.col("county").isin(areas))


def sites_in_county(sites: DataFrame, county: str) -> DataFrame:
    """Catalog rows of one county (exact name)."""
    return sites.where(F.col("county") == county)


def sites_at_point(sites: DataFrame, lat: float, lon: float) -> DataFrame:
    """Catalog rows located exactly at a clicked point; several may share it."""
    return sites.where((F.col("lat") == F.lit(lat)) & (F.col("lon") == F.lit(lon)))


def search_sites(sites: DataFrame, q: str, mode: str = "prefix") -> DataFrame:
    """Distinct addresses matching typed text, ignoring case.

    ``mode="prefix"`` (the map search box) keeps addresses whose lower-cased
    text starts with the lower-cased query; ``"contains"`` keeps those that
    contain it anywhere.  Nothing is trimmed, so inner and leading spaces
    must match.
    """
    # One letter for one: lower() alone turns İ into two and Σ into ς at the end of a word.
    text, query = (F.lower(F.translate(c, "İΣ", "iσ")) for c in (F.col("address"), F.lit(q)))
    if mode == "prefix":
        match = F.startswith(text, query)
    elif mode == "contains":
        match = F.contains(text, query)
    else:
        raise ValueError(f"mode must be 'prefix' or 'contains', got {mode!r}")
    return sites.where(match).select("address").distinct()


def resolve_selection(
    sites: DataFrame,
    areas: Sequence[str] = (ALL,),
    picks: Sequence[str] | None = None,
    click: tuple[float, float] | None = None,
    ring: list[list[float]] | None = None,
) -> DataFrame:
    """The distinct addresses one selection covers.

    The area catalog is the rows of ``areas`` (``All`` for every row).
    ``picks`` are the addresses the user kept: ``All`` expands to every
    area-catalog address, other picks count only when they are area-catalog
    addresses.  Without picks, the map interaction decides: a ``click``
    ``(lat, lon)`` selects the sites exactly there and wins over a drawn
    ``ring`` of ``[lon, lat]`` points, which selects the sites strictly
    inside it.  With neither, nothing is selected.
    """
    catalog = sites_in_areas(sites, areas)
    if picks is not None:
        if ALL in picks:
            return addresses(catalog)
        chosen = sites.sparkSession.createDataFrame([(p,) for p in dict.fromkeys(picks)], "address string")
        return chosen.join(addresses(catalog), "address", "left_semi")
    if click is not None:
        return addresses(sites_at_point(catalog, click[0], click[1]))
    if ring is not None:
        from footfall.operators.geo import point_in_ring

        shape = F.lit(ring).cast("array<array<double>>")
        return addresses(catalog.where(point_in_ring(F.col("lon"), F.col("lat"), shape)))
    return addresses(catalog.limit(0))


def addresses(sites: DataFrame) -> DataFrame:
    """The distinct addresses of a set of catalog rows."""
    return sites.select("address").distinct()


def valid_addresses(picks: DataFrame, sites: DataFrame) -> DataFrame:
    """Picked addresses that are also catalog addresses (exact text)."""
    return picks.select("address").intersect(sites.select("address"))


def area_options(sites: DataFrame) -> DataFrame:
    """``All``, then the distinct city names and the distinct county names sorted together.

    A name that is both a city and a county appears twice.  Sorting is by
    Unicode code point (binary, case-sensitive).
    """
    cities = sites.where(F.col("city").isNotNull()).select(F.col("city").alias("option")).distinct()
    counties = sites.where(F.col("county").isNotNull()).select(F.col("county").alias("option")).distinct()
    names = cities.unionAll(counties)
    ranked = names.select(
        (F.row_number().over(_global_order("option")) + 1).cast("int").alias("position"), "option"
    )
    first = sites.sparkSession.createDataFrame([(1, ALL)], "position int, option string")
    return first.unionByName(ranked)


def _global_order(*cols):
    from pyspark.sql import Window

    # Option lists are a few hundred names at most: one ordered partition.
    return Window.orderBy(*cols)


def counts_for_sites(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Count rows whose address is one of the sites' addresses.

    A left semi join against the distinct addresses: an address listed twice
    in the catalog never multiplies rows, while repeated feed rows stay.
    """
    return counts.join(sites.select("address"), "address", "left_semi").select(*counts.columns)


def filter_dates(counts: DataFrame, start: _dt.date | None, end: _dt.date | None) -> DataFrame:
    """Rows from ``start`` 00:00 through ``end`` 23:59:59.999999 (both days included)."""
    out = counts
    if start is not None:
        out = out.where(F.col("ts") >= ntz_literal(start))
    if end is not None:
        out = out.where(F.col("ts") < ntz_literal(end + _dt.timedelta(days=1)))
    return out


def filter_phase(counts: DataFrame, phase: int | None) -> DataFrame:
    """One signal phase; ``None`` (the choice ``All``) keeps every row, null phases included."""
    if phase is None:
        return counts
    return counts.where(F.col("phase") == F.lit(phase))


def filter_counts(
    counts: DataFrame,
    sites: DataFrame | None = None,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
    phase: int | None = None,
) -> DataFrame:
    """Rows of the selected sites between two dates (both included) and of one phase."""
    out = counts if sites is None else counts_for_sites(counts, sites)
    return filter_phase(filter_dates(out, start, end), phase)


def phase_options(counts: DataFrame) -> DataFrame:
    """``All``, then each non-null phase present, numerically ascending, as ``Phase n``."""
    phases = counts.where(F.col("phase").isNotNull()).select("phase").distinct()
    ranked = phases.select(
        (F.row_number().over(_global_order("phase")) + 1).cast("int").alias("position"),
        phase_label("phase").alias("option"),
        "phase",
    )
    first = counts.sparkSession.createDataFrame([(1, ALL, None)], "position int, option string, phase int")
    return first.unionByName(ranked)


def time_extent(spans: DataFrame) -> DataFrame:
    """Earliest ``first_ts``, latest ``last_ts`` and their dates: the default date range."""
    return spans.agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")).select(
        "first_ts", "last_ts",
        F.to_date("first_ts").alias("first_day"), F.to_date("last_ts").alias("last_day"),
    )


def distinct_signals(counts: DataFrame) -> DataFrame:
    """The distinct signal ids among the rows."""
    return counts.select("signal_id").distinct()


def sites_extent(sites: DataFrame) -> DataFrame:
    """Mean position and bounding box of catalog rows (repeats weigh each time)."""
    return sites.agg(
        F.avg("lat").alias("centre_lat"), F.avg("lon").alias("centre_lon"),
        F.min("lat").alias("min_lat"), F.min("lon").alias("min_lon"),
        F.max("lat").alias("max_lat"), F.max("lon").alias("max_lon"),
    )
