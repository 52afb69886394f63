"""Helpers for feed dates (``yyyyMMdd`` strings) and the fiscal calendar."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS_PER_YEAR = 4


def feed_date_sql(col_name: str) -> str:
    """Build the SQL expression used by ``parse_feed_date``.

    This runs on every feed row, so it parses with integer arithmetic, which is several times
    faster than ``try_to_date``. An invalid day or month rolls over into a different month and
    is rejected by the month check.
    """
    quoted_col = f"`{col_name}`"
    date_int = f"try_cast({quoted_col} AS INT)"
    month = f"{date_int} DIV 100 % 100"
    months_elapsed = f"CAST(({date_int} DIV 10000 - 1) * 12 + {month} - 1 AS INT)"
    parsed = f"date_add(add_months(DATE '0001-01-01', {months_elapsed}), {date_int} % 100 - 1)"
    all_digits = f"({date_int} >= 10000000 OR {quoted_col} RLIKE '^(?!0000)[0-9]{{8}}')"
    return f"IF(octet_length({quoted_col}) = 8 AND {all_digits} AND month({parsed}) = {month}, {parsed}, NULL)"


def parse_feed_date(col_name: str) -> Column:
    """Parse ``col_name`` as a date of exactly eight ASCII digits, returning null if invalid."""
    return F.expr(feed_date_sql(col_name))


def format_feed_date(date_col: Column | str) -> Column:
    """Format a date column as a ``yyyyMMdd`` string."""
    return F.date_format(date_col, "yyyyMMdd")


def to_feed_date_string(value: date) -> str:
    """Format a Python date as ``yyyyMMdd``, for predicate pushdown to the landed files."""
    return value.isoformat().replace("-", "")


def fiscal_period(end_date: Column | str) -> Column:
    """Map months 1-3, 4-7, 8-11 and 12 to fiscal periods 1 to 4.

    This is not the calendar quarter: a report that ends on 31 July counts as the half year.
    """
    return (F.floor(F.month(end_date) / 4) + 1).cast("int")


def fiscal_columns(end_date: Column | str) -> list[Column]:
    """Derive ``fiscal_year`` and ``fiscal_period`` from a report's end date."""
    return [
        F.year(end_date).alias("fiscal_year"),
        fiscal_period(end_date).alias("fiscal_period"),
    ]


def period_end(year: Column, period: Column) -> Column:
    """Return 31 March, 30 June or 30 September for periods 1 to 3, otherwise 31 December."""
    month = F.when(period.between(1, 3), period * 3).otherwise(12)
    return F.last_day(F.make_date(year, month, F.lit(1)))


def period_number(year: Column, period: Column) -> Column:
    """Return a sequential index that increases by one per fiscal period."""
    return year * PERIODS_PER_YEAR + period


def shift_days(date_col: Column | str, days: Column | int) -> Column:
    """Add ``days`` calendar days to a date, or subtract them if negative."""
    return F.date_add(date_col, days)


def last_active_day(delisted_on: Column | str, as_of: date) -> Column:
    """Return the day before delisting, even if in the future, or ``as_of`` if there is none."""
    return F.coalesce(shift_days(delisted_on, -1), F.lit(as_of))


def announcement_or_end(ann_date: Column | str, end_date: Column | str) -> Column:
    """Return a report's announcement date, falling back to its period end if null."""
    return F.coalesce(ann_date, end_date)


def first_announcement(ann_dates: list[Column | str], end_date: Column | str) -> Column:
    """Return the earliest non-null announcement date, falling back to the period end."""
    return announcement_or_end(F.least(*ann_dates), end_date)
