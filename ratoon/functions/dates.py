"""Date expressions for ``timestamp_ntz`` columns, independent of the current time and the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_format,
    explode,
    lit,
    sequence,
    trunc,
    when,
)

# UTC offset of the estates' local time.
LOCAL_OFFSET = timedelta(hours=7)

# A pay period must match the format yyyy-MM exactly.
PERIOD_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"


def day_of(moment: Column | str) -> Column:
    return (col(moment) if isinstance(moment, str) else moment).cast("date")


def month_of(moment: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(day_of(moment), "month")


def local_day(utc_moment: Column, offset: timedelta = LOCAL_OFFSET) -> Column:
    """Convert a UTC timestamp to the estates' local date."""
    return day_of(utc_moment + lit(offset))


def previous_period(moment: Column | str) -> Column:
    """Return the pay period preceding the timestamp's month."""
    return date_format(add_months(month_of(moment), -1), "yyyy-MM")


def period_start(period: Column) -> Column:
    """Return the first day of a pay period, or null if the period is malformed. Whitespace is not trimmed."""
    return when(period.rlike(rf"\A{PERIOD_PATTERN}\z"), period.try_cast("date"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, with no time zone adjustment."""
    return (end - start).cast("decimal(18,6)")


def explode_date_range(first_day: date, last_day: date) -> Column:
    """Generate one row per calendar day from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError(
            f"the last day {last_day} lies before the first day {first_day}"
        )
    return explode(sequence(lit(first_day), lit(last_day)))
