"""Date and ``timestamp_ntz`` expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years outside this range are data entry errors, such as two-digit years.
FIRST_YEAR, LAST_YEAR = 1900, 2099


def try_make_date(year: str, month: str, day: str) -> Column:
    """Build a date from year, month and day columns; null if any part is null or invalid."""
    is_valid_month = F.col(year).between(FIRST_YEAR, LAST_YEAR) & F.col(month).between(
        1, 12
    )
    days_in_month = F.day(F.last_day(F.make_date(year, month, F.lit(1))))
    is_valid_day = F.col(day).between(1, days_in_month)
    return F.when(is_valid_month, F.when(is_valid_day, F.make_date(year, month, day)))


def month_index(date: Column | str) -> Column:
    """Return the months since year 0, so consecutive months map to consecutive integers."""
    return F.year(date) * 12 + F.month(date) - 1


def ceil_to_date(timestamp: str) -> Column:
    """Round a timestamp up to the date of the first midnight at or after it."""
    day = F.to_date(timestamp)
    return F.when(F.col(timestamp) == day.cast("timestamp_ntz"), day).otherwise(
        F.date_add(day, 1)
    )
