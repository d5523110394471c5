"""Calendar arithmetic on months, which are stored as the date of their first day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from rationcast.settings import MONSOON_MONTHS

_PERIOD = r"\A[0-9]{4}[_-](?:0[1-9]|1[0-2])\z"


def is_period(name: str) -> Column:
    """Return whether the value is exactly in ``YYYY_MM`` or ``YYYY-MM`` format; false for null."""
    return F.col(name).isNotNull() & F.col(name).rlike(_PERIOD)


def period_start(name: str) -> Column:
    """Parse a period string into the first day of its month, or null if it is invalid."""
    year = F.substring(name, 1, 4).cast("int")
    month = F.substring(name, 6, 2).cast("int")
    return F.when(is_period(name), F.make_date(year, month, F.lit(1)))


def format_period(date_col: Column | str) -> Column:
    """Format a date as ``YYYY_MM``."""
    return F.format_string("%04d_%02d", F.year(date_col), F.month(date_col))


def month_start(date_col: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.col(date_col).cast("date"), "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def in_monsoon(date_col: Column | str) -> Column:
    """Return whether the date falls in the monsoon season."""
    return F.month(date_col).isin(*MONSOON_MONTHS)


def month_array(months: Sequence[date]) -> Column:
    """Return the months as an array literal, typed as ``array<date>`` even when empty."""
    return F.array(*(F.lit(month.isoformat()) for month in months)).cast("array<date>")


def shift_month(month: date, offset: int) -> date:
    """Return the first day of the month ``offset`` months after ``month``."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)
