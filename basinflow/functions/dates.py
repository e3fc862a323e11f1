"""Date arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    call_function,
    datediff,
    expr,
    floor,
    lit,
    sequence,
    when,
    year,
)

from basinflow.functions.columns import as_column

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def floor_to_day(timestamp: Column | str = "ts") -> Column:
    return as_column(timestamp).cast("date")


def is_midnight(timestamp: Column | str = "ts") -> Column:
    return as_column(timestamp) == floor_to_day(timestamp).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return call_function("div", as_column(end) - as_column(start), expr(_MICROSECOND))


def to_micros(timestamp: Column | str) -> Column:
    """Microseconds since 1970-01-01."""
    return micros_between(expr(_EPOCH), timestamp)


def from_micros(micros: Column | str) -> Column:
    return expr(_EPOCH) + expr(_MICROSECOND) * as_column(micros)


def span_years(start: Column | str, end: Column | str) -> Column:
    """Return the difference between two dates in 365-day years, rounded to one decimal place."""
    return F.round(datediff(end, start) / 365.0, 1)


def decade_of(date: Column | str) -> Column:
    return (floor(year(date) / 10) * 10).cast("int")


def ten_year_ticks(start: Column | str, end: Column | str) -> Column:
    """Return every tenth year from the start year through the end year. Empty if the end year is earlier."""
    start_year, end_year = year(start), year(end)
    return when(
        start_year <= end_year, sequence(start_year, end_year, lit(10))
    ).otherwise(array())


def water_year(date: Column | str) -> Column:
    """Return the water year (1 October to 30 September), labeled by the calendar year in which it ends."""
    return year(add_months(date, 3))
