"""Strict, zone-free parsers and validators for raw sale text.

Every parser returns NULL (never raises) on text it does not accept, so the same
expressions run under ANSI and non-ANSI sessions. All are built-in Spark expressions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketflow.schema import PRICE_TYPE

# Text shapes accepted by the parsers (anchored, ASCII digits only).
# ``\z`` (not ``$``) so that a trailing line break never passes as part of a value.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?\z"
DATE_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?\z"
NUMBER_PATTERN = r"^-?[0-9]+(?:\.[0-9]+)?\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: Column | str) -> Column:
    """``yyyy-MM-dd`` naming a real calendar day, as a DATE; else NULL."""
    c = _c(col)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_date_timestamp(col: Column | str) -> Column:
    """``yyyy-MM-dd`` naming a real day, as a zone-free timestamp at midnight; else NULL."""
    return parse_date(col).cast("timestamp_ntz")


def is_valid_date(col: Column | str) -> Column:
    return parse_date(col).isNotNull()


def is_valid_time(col: Column | str) -> Column:
    """``H:mm`` or ``H:mm:ss``, hour 0-23 in one or two digits, minutes and seconds 00-59.

    The strict pattern fixes the shape; the cast on a fixed day checks the ranges.
    """
    c = _c(col)
    ranges_ok = F.concat(F.lit("2000-01-01 "), c).try_cast("timestamp_ntz").isNotNull()
    return F.coalesce(c.rlike(TIME_PATTERN) & ranges_ok, F.lit(False))


def parse_departure(date_col: Column | str, time_col: Column | str) -> Column:
    """Journey date, a space and departure time as a zone-free timestamp; else NULL.

    The date must be ``yyyy-MM-dd`` naming a real day and the time ``H:mm`` or
    ``H:mm:ss`` with hour 0-23. A strict pattern fixes the shape (one regular
    expression per row); the cast then rejects impossible days, hours, minutes and
    seconds. ``concat`` (not ``concat_ws``) keeps a missing time missing instead of
    reading it as midnight.
    """
    text = F.concat(_c(date_col), F.lit(" "), _c(time_col))
    return F.when(text.rlike(DATE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def is_valid_number(col: Column | str) -> Column:
    """Optional '-', digits, and optionally '.' and digits."""
    return F.coalesce(_c(col).rlike(NUMBER_PATTERN), F.lit(False))


def is_valid_integer(col: Column | str) -> Column:
    """Optional '-' and digits."""
    return F.coalesce(_c(col).rlike(INTEGER_PATTERN), F.lit(False))


def parse_price(col: Column | str) -> Column:
    """The exact decimal a price text spells, else NULL.

    A decimal cast (not a double cast) is used so that ``NaN`` and ``1d`` are rejected
    and totals are exact whatever the partitioning.
    """
    c = _c(col)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(PRICE_TYPE))


def parse_price_or_zero(col: Column | str) -> Column:
    return F.coalesce(parse_price(col), F.lit(0).cast(PRICE_TYPE))


def parse_minutes(col: Column | str) -> Column:
    """Delay minutes as a double when the text is a plain number ('15.0' is 15); else NULL."""
    c = _c(col)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
