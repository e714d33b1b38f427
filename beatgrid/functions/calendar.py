"""Time dimension expressions. The key is a sequential hour number, so facts can compute it without a join."""

from __future__ import annotations

from datetime import date

# Inclusive date range covered by the warehouse.
START_DATE = date(2016, 1, 1)
END_DATE = date(2021, 12, 31)

NUM_DAYS = (END_DATE - START_DATE).days + 1
HOURS_PER_DAY = 24


def in_calendar(day: str) -> str:
    """Check whether a date is within the warehouse's date range."""
    return f"({day} >= DATE '{START_DATE}' AND {day} <= DATE '{END_DATE}')"


def in_year(day: str, year: int) -> str:
    """Check whether a date is in `year`, using a range predicate so that file statistics allow data skipping."""
    return f"({day} >= DATE '{year}-01-01' AND {day} <= DATE '{year}-12-31')"


def before_year(day: str, year: int) -> str:
    """Check whether a date is before the start of `year`."""
    return f"({day} < DATE '{year}-01-01')"


def day_number(day: str) -> str:
    """Return the number of days since `START_DATE`."""
    return f"datediff({day}, DATE '{START_DATE}')"


def date_from_day_number(day_offset: str) -> str:
    """Convert a day number back to a date."""
    return f"date_add(DATE '{START_DATE}', int({day_offset}))"


def date_key(day: str, hour: str) -> str:
    """Return the key for a date and hour, starting from 1 at midnight on `START_DATE`."""
    return f"(bigint({day_number(day)}) * {HOURS_PER_DAY} + {hour} + 1)"


def date_from_key(key: str) -> str:
    """Extract the date from a date key."""
    return date_from_day_number(f"({key} - 1) DIV {HOURS_PER_DAY}")


def hour_from_key(key: str) -> str:
    """Extract the hour of day from a date key."""
    return f"int(({key} - 1) % {HOURS_PER_DAY})"


def iso_weekday(day: str) -> str:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({day}) + 1)"


def is_weekend(weekday: str) -> str:
    """Check whether an ISO weekday is Saturday or Sunday."""
    return f"({weekday} >= 6)"


def count_dates_on_weekday(weekday: str) -> str:
    """Count the dates in the warehouse's date range that fall on an ISO weekday."""
    return f"(({NUM_DAYS + 6} - pmod({weekday} - {START_DATE.isoweekday()}, 7)) DIV 7)"


def week_start(day: str) -> str:
    """Return the Monday of a date's week, regardless of the session time zone."""
    return f"date_sub({day}, weekday({day}))"
