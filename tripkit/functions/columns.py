"""Scalar column functions shared by the trip jobs."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripkit.schemas import MONEY

# Vendor names by vendor ID; every other ID, and NULL, is an unknown vendor.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "Verifone Inc."}
UNKNOWN_VENDOR = "Unknown Vendor"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vendor_name(vendor_id: Column | str) -> Column:
    """Searched CASE from vendor ID to vendor name."""
    vid = _col(vendor_id)
    expr = None
    for code, name in VENDOR_NAMES.items():
        expr = (F.when(vid == code, F.lit(name)) if expr is None
                else expr.when(vid == code, F.lit(name)))
    return expr.otherwise(F.lit(UNKNOWN_VENDOR))


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole seconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def money(c: Column | str) -> Column:
    """Exact decimal(38,9) money: the double value rounded to nine places.

    NaN, infinities and values beyond the decimal's range become NULL instead
    of failing the job.
    """
    return _col(c).try_cast(MONEY)


def round_half_even_int(c: Column | str) -> Column:
    """Whole-number doubles such as ``2.0`` to int, rounding halves to even.

    Values outside the int range become NULL instead of failing the job.
    """
    return F.bround(_col(c), 0).try_cast("int")


def whole_number(text: Column) -> Column:
    """Text such as ``2`` or ``2.0`` to bigint; anything else, and what does not fit, is NULL."""
    return F.when(text.rlike(r"^[+-]?\d+(\.0*)?$"), F.substring_index(text, ".", 1).try_cast("bigint"))


def to_int(c: Column | str) -> Column:
    """Integer codes to int; values outside the int range become NULL."""
    return _col(c).try_cast("int")


def parse_timestamp(c: Column | str) -> Column:
    """Text to a timestamp without time zone; unparseable text becomes NULL."""
    return _col(c).try_cast("timestamp_ntz")


def ntz_literal(value) -> Column:
    """A timestamp-without-time-zone literal from a ``datetime``, ``date`` or ISO text.

    Built from text, so neither the Python process's zone nor the session's
    zone shifts the wall-clock value.
    """
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = f"{value.isoformat()} 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def timestamp_text(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, plus ``.ffffff`` only when there is a fractional second."""
    ts = _col(c)
    # A cast keeps zone-free times as they are, whatever the session's zone.
    text = ts.cast("string")
    whole, fraction = F.substring_index(text, ".", 1), F.substring_index(text, ".", -1)
    return F.when(F.contains(text, F.lit(".")), F.concat(whole, F.lit("."), F.rpad(fraction, 6, "0"))).otherwise(text)


def row_fingerprint(*cols: str) -> Column:
    """32-character hex MD5 over the named columns.

    Each value is first turned into text (full microseconds for times, the
    shortest exact form for doubles), then the columns are encoded as a JSON
    object. JSON quoting keeps separators inside values from colliding, and a
    NULL omits its key, so NULL differs from every value and NULLs in
    different columns differ from each other.
    """
    return F.md5(F.to_json(F.struct(*[_value_text(c).alias(c) for c in cols])))


def _value_text(name: str) -> Column:
    """Text of a value; a negative zero is written like the zero it equals."""
    text = F.col(name).cast("string")
    number = F.typeof(F.col(name)).isin("double", "float")
    return F.when(number & (text == "-0.0"), F.lit("0.0")).otherwise(text)


_BOUNDARY_LOWER_UPPER = re.compile(r"([a-z0-9])([A-Z])")
_BOUNDARY_CAPITAL_RUN = re.compile(r"([A-Z]+)([A-Z][a-z])")


def snake_case(name: str) -> str:
    """``VendorID`` -> ``vendor_id``, ``PULocationID`` -> ``pu_location_id``.

    An underscore goes before a capital that follows a lower-case letter or a
    digit, and before the last capital of a run of capitals followed by a
    lower-case letter; then everything is lower-cased.
    """
    name = _BOUNDARY_CAPITAL_RUN.sub(r"\1_\2", name)
    name = _BOUNDARY_LOWER_UPPER.sub(r"\1_\2", name)
    return name.lower()
