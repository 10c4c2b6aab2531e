"""Number columns: rounding, labels and parsing text back to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total(volume: Column | str = "volume") -> Column:
    """Sum of volumes with nulls skipped; a group of only nulls sums to 0."""
    return F.coalesce(F.sum(_col(volume)), F.lit(0.0))


def _infinite(volume: Column) -> Column:
    return F.abs(volume.cast("double")) == float("inf")


def exact_volume(volume: Column | str = "volume") -> Column:
    """A volume as an exact decimal (six places), for sums that are stored and added up again.

    Decimals have no infinity, so an infinite volume raises an error rather
    than vanish from the sums.
    """
    v = _col(volume)
    return F.when(_infinite(v), F.raise_error(F.lit("infinite volume"))).otherwise(v.cast("decimal(28,6)"))


def rounded_total(volume: Column | str = "volume") -> Column:
    """Sum of volumes rounded half to even to a whole number; all-null gives 0.

    Volumes are summed as exact decimals (six places), so the rounding does
    not depend on the order in which partitions are added up: a sum that is
    exactly a half always goes to the even neighbour.  With an infinite
    volume the sum is infinite, and NaN if both signs occur.
    """
    v = _col(volume)
    exact = F.sum(F.when(~_infinite(v), v.cast("decimal(28,6)")))
    infinite = F.sum(F.when(_infinite(v), v.cast("double")))
    return F.coalesce(infinite, F.bround(F.coalesce(exact, F.lit(0).cast("decimal(28,6)")), 0).cast("double"))


def round_volume(x: Column | str) -> Column:
    """Round to a whole number, half to even (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(_col(x), 0)


def _no_negative_zero(x: Column) -> Column:
    return F.when(x == 0, F.lit(0.0)).otherwise(x)


def volume_label(x: Column | str) -> Column:
    """A whole number with thousands separators and no decimals (``1,234``)."""
    return F.format_number(_no_negative_zero(round_volume(x)), 0)


def _one_decimal(x: Column) -> Column:
    # DecimalFormat rounds the exact binary value half to even, so 1.15 -> 1.1.
    return F.call_function("format_number", x, F.lit("0.0"))


def compact_number(x: Column | str, whole: bool = False) -> Column:
    """``1.2 K``, ``3.4 M`` or ``5.6 B`` from 1e3, 1e6 and 1e9 upwards.

    The suffix is picked before rounding, so 999,960 gives ``1000.0 K``.  A
    value under 1,000 (negatives included) prints unchanged: with one decimal
    for a measure (``523.0``), or as a plain integer when ``whole`` is set
    (counts such as a number of sites).
    """
    v = _col(x)
    d = v.cast("double")
    small = v.cast("long").cast("string") if whole else _one_decimal(d)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(d >= 1e9, F.concat(_one_decimal(d / 1e9), F.lit(" B")))
        .when(d >= 1e6, F.concat(_one_decimal(d / 1e6), F.lit(" M")))
        .when(d >= 1e3, F.concat(_one_decimal(d / 1e3), F.lit(" K")))
        .otherwise(small)
    )


_PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def decimal_text(x: Column | str) -> Column:
    """A number as plain decimal text (``1004``, ``12.0``); a null double as ``nan``.

    Integral types print without a point; doubles print with at least one
    decimal and never in exponent form.
    """
    v = _col(x)
    as_double = v.cast("double")
    whole = (F.abs(as_double) < 1e15) & (as_double == F.floor(as_double))
    text = F.when(whole, F.format_string("%.1f", as_double)).otherwise(
        F.call_function("format_number", as_double, F.lit("0.0################"))
    )
    return F.coalesce(text, F.lit("nan"))


def integer_text(x: Column | str) -> Column:
    """An integral number as decimal text."""
    return _col(x).cast("string")


def coerce_numeric(text: Column | str) -> Column:
    """Parse text as a number where a comma is a decimal point.

    ``1,5`` gives 1.5; ``1,234,5`` (two points), ``nan``, ``x`` and anything
    that is not a plain decimal number give null.
    """
    t = F.replace(_col(text).cast("string"), F.lit(","), F.lit("."))
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast("double"))


def nan_to_null(x: Column | str) -> Column:
    """NaN as null, so sums and counts skip it as pandas does."""
    v = _col(x)
    return F.when(~F.isnan(v), v)
