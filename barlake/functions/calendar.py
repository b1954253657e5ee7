"""Date expressions: run ranges and weekday arithmetic, all built-in columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.layout import STOOQ

# A Monday, used as the origin for weekday counting.
_MONDAY = "1970-01-05"


def wall_clock(moment) -> Column:
    """A zone-free timestamp literal for a naive datetime: the same wall-clock
    value whatever the session or machine time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def in_run_range(provider: Column, day: Column, start: Column, end: Column) -> Column:
    """The run's requested range: Stooq includes the end day, Yahoo excludes it.
    A range whose start is after its end holds nothing."""
    return (day >= start) & F.when(provider == STOOQ, day <= end).otherwise(day < end)


def in_range_for(end_included: bool, day: Column, start: Column, end: Column) -> Column:
    return (day >= start) & ((day <= end) if end_included else (day < end))


def weekdays_through(day: Column) -> Column:
    """Number of Monday-to-Friday dates from a fixed Monday up to ``day``."""
    n = F.datediff(day, F.lit(_MONDAY).cast("date"))
    weeks = F.floor(n / F.lit(7))
    rem = F.pmod(n, F.lit(7))
    return weeks * 5 + F.least(rem + 1, F.lit(5))


def weekdays_between(after: Column, through: Column) -> Column:
    """Weekdays d with ``after`` < d <= ``through`` (0 when through <= after)."""
    return F.greatest(weekdays_through(through) - weekdays_through(after), F.lit(0))


def is_weekday(day: Column) -> Column:
    return F.dayofweek(day).between(2, 6)


def day_name(day: Column) -> Column:
    return F.date_format(day, "EEEE")


def epoch_micros(moment: str) -> str:
    """SQL for the microseconds from 1970 to a zone-free timestamp, as a
    decimal. It uses the fields of the timestamp only, so it does not depend on
    the session's time zone, whose clock changes would shift some moments."""
    return (
        f"(CAST(datediff(CAST({moment} AS DATE), DATE'1970-01-01') AS DECIMAL(20,0)) * 86400000000"
        f" + CAST(hour({moment}) * 3600 + minute({moment}) * 60 AS DECIMAL(20,0)) * 1000000"
        f" + CAST(extract(SECOND FROM {moment}) * 1000000 AS DECIMAL(20,0)))"
    )
