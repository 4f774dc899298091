"""Column expressions reused by the reports: rounding, percentages, labels, flags.

Each helper is written once so that every report rounds, labels and classifies rows
the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketflow.schema import (
    MISSING_STATION_TEXT,
    PEAK_HOURS,
    PERIOD_OFF_PEAK,
    PERIOD_PEAK,
    PERIOD_UNKNOWN,
    ROUTE_SEPARATOR,
)

# Leading and trailing white space, including tabs and no-break spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_even(col: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves to even, on the scaled value.

    ``rint(x * 100) / 100`` matches how array libraries round (3.125 gives 3.12),
    which neither ``round`` (half up) nor ``bround`` on the unscaled value does.
    """
    scale = float(10**places)
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale)


def percent(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` as a double; NULL when ``whole`` is 0."""
    return F.try_divide(_c(part).cast("double"), _c(whole).cast("double")) * F.lit(100.0)


def rounded_percent(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    return round_half_even(percent(part, whole), places)


def money(col: Column | str) -> Column:
    """An exact decimal money total as a double."""
    return _c(col).cast("double")


def mean_of(total: Column | str, count: Column | str) -> Column:
    """Mean from an exact total and a count: total as a double divided by count."""
    return F.try_divide(_c(total).cast("double"), _c(count).cast("double"))


def strip_edges(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def on_time_flag(status: Column | str = "journey_status") -> Column:
    """1 when the stripped, lower-cased status is 'on time'; 0 otherwise, NULL included."""
    norm = F.lower(strip_edges(status))
    return F.when(norm == F.lit("on time"), F.lit(1)).otherwise(F.lit(0))


def route_label(
    departure: Column | str = "departure_station",
    arrival: Column | str = "arrival_destination",
) -> Column:
    """Directed label 'A to B'; a missing station prints as 'nan'."""
    return F.concat(
        F.coalesce(_c(departure), F.lit(MISSING_STATION_TEXT)),
        F.lit(ROUTE_SEPARATOR),
        F.coalesce(_c(arrival), F.lit(MISSING_STATION_TEXT)),
    )


def hour_in(hours: Sequence[int], hour: Column | str = "departure_hour") -> Column:
    return _c(hour).isin(list(hours))


def period_predicate(
    period: str,
    hour: Column | str = "departure_hour",
    peak_hours: Sequence[int] = PEAK_HOURS,
) -> Column:
    """Row filter for a period: peak hours, the other hours of the day, or everything.

    The unknown hour -1 is neither peak nor off-peak.
    """
    peak = list(peak_hours)
    if period == PERIOD_PEAK:
        return hour_in(peak, hour)
    if period == PERIOD_OFF_PEAK:
        return hour_in([h for h in range(24) if h not in peak], hour)
    return F.lit(True)


def period_label(
    hour: Column | str = "departure_hour",
    peak_hours: Sequence[int] = PEAK_HOURS,
) -> Column:
    """'peak', 'off-peak' or 'unknown' (hour outside 0-23) for each row."""
    peak = list(peak_hours)
    off = [h for h in range(24) if h not in peak]
    h = _c(hour)
    return (
        F.when(h.isin(peak), F.lit(PERIOD_PEAK))
        .when(h.isin(off), F.lit(PERIOD_OFF_PEAK))
        .otherwise(F.lit(PERIOD_UNKNOWN))
    )


def null_safe_key_order(*cols: str) -> list[Column]:
    """Ascending order on group keys with NULLs last, the tie-break of every ranked report."""
    return [F.col(c).asc_nulls_last() for c in cols]



def delay_band(minutes: Column | str, edges: Sequence[float]) -> Column:
    """Index of the left-closed band [edges[i], edges[i+1]) holding ``minutes``; NULL if none.

    Missing minutes, minutes below the first edge and minutes at or past the last edge
    are in no band; the upper bound is always tested, even when it is infinite.
    """
    m = _c(minutes)
    band = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        cond = (m >= F.lit(float(lo))) & (m < F.lit(float(hi)))
        band = F.when(cond, F.lit(i)) if band is None else band.when(cond, F.lit(i))
    return band if band is not None else F.lit(None).cast("int")


def day_of_week(day: Column | str) -> Column:
    """English weekday name of a date (Monday ... Sunday); 'Unknown' when the date is NULL."""
    return F.coalesce(F.date_format(_c(day), "EEEE"), F.lit("Unknown"))


def weekday_index(day: Column | str) -> Column:
    """0 for Monday to 6 for Sunday; NULL when the date is NULL."""
    return F.weekday(_c(day))
