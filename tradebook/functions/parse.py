"""Typed readings of export fields, with the ledger's lenient rules.

Each function maps a text Column to a typed Column with built-in expressions only. Nothing here
throws on bad input, so the functions are safe under ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The numeric prefix a lenient amount reading takes: optional spaces, an optional sign,
# digits with an optional point and digits (or a point and digits), then an optional exponent.
# Text without such a prefix gives the number after its last bar.
_NUMERIC_PREFIX = (r"(?s)^(?: *|.*[|])"
                   r"([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)")

# A whole value that is numeric after commas are removed (used when profiling).
NUMERIC_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_TRADE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_EXPIRY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})$"
# Year texts and what stands before them in the full year.
_EXPIRY_YEARS = {"[0-9]{4}": "", "[0-6][0-9]": "20", "[7-9][0-9]": "19"}


def wall_clock(moment: dt.datetime) -> Column:
    """A Python time as a zone-less literal; built from text, so no session zone can shift it."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_trade_time(text: Column) -> Column:
    """The first 19 characters as `yyyy-MM-ddTHH:mm:ss` wall-clock time; the UTC offset is dropped.

    No time-zone shift is applied, so an evening trade keeps its calendar day. Text of another
    shape, or an impossible time, gives NULL.
    """
    head = F.substring(text, 1, 19)
    return F.when(text.rlike(_TRADE_TIME_SHAPE), head.try_cast("timestamp_ntz"))


def root_symbol(text: Column) -> Column:
    """The text before the first space, which drops an option's contract code."""
    return F.substring_index(text, " ", 1)


def parse_amount(text: Column) -> Column:
    """A money field read leniently as decimal(38,2).

    Commas are removed and the longest numeric prefix is taken; text without one (blank, `--`)
    is 0. Ties round away from zero. NULL stays NULL, and a value that does not fit gives NULL.
    """
    # The appended zero is the value of text without a number. Each step uses its input once: Spark
    # copies an expression that is used twice, and code that grows too long is never compiled.
    clean = F.concat(F.replace(text, F.lit(","), F.lit("")), F.lit("|0"))
    return F.regexp_extract(clean, _NUMERIC_PREFIX, 1).try_cast("decimal(38,2)")


def parse_quantity(text: Column) -> Column:
    """parse_amount's two-place value, then rounded half away from zero to a whole number."""
    return parse_amount(text).cast("decimal(38,0)")


def parse_strike(text: Column) -> Column:
    """A strike price, read exactly as an amount (thousands separators included)."""
    return parse_amount(text)


def parse_expiration(text: Column) -> Column:
    """A month/day/year expiry; two-digit years 00-69 are 20xx and 70-99 are 19xx.

    Blank text, impossible dates and other shapes give NULL.
    """
    iso = text
    for year, century in _EXPIRY_YEARS.items():
        iso = F.regexp_replace(iso, rf"^([0-9]{{1,2}})/([0-9]{{1,2}})/({year})$(?s:.*)",
                               f"{century}$3-$1-$2")
    return F.when(text.rlike(_EXPIRY_SHAPE), iso.try_cast("date"))


def days_past_expiry(expiration: Column, as_of: Column) -> Column:
    """Days from the expiry to the date of the clock: positive after expiry, negative before.

    This is the opposite sign of days-to-expiration, kept on purpose.
    """
    return F.datediff(F.to_date(as_of), expiration).cast("decimal(38,0)")


def round_price(value: Column) -> Column:
    """A vendor price times 100, rounded half to even in double precision, divided by 100.

    NaN and NULL give NULL.
    """
    usable = value.isNotNull() & ~F.isnan(value)
    return F.when(usable, (F.rint(value * 100.0) / 100.0).try_cast("decimal(38,2)"))


def truncate_volume(value: Column) -> Column:
    """A volume truncated toward zero to a whole number; NULL and NaN give NULL."""
    usable = value.isNotNull() & ~F.isnan(value)
    whole = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value))
    return F.when(usable, whole.cast("long"))


def strip_space(text: Column) -> Column:
    """The text without leading and trailing white space (tabs and line breaks included)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_bool(text: Column) -> Column:
    """`true` or `false`, ignoring case and surrounding white space; anything else is NULL."""
    t = F.lower(strip_space(text))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))
