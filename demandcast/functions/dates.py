"""Date parsing and month arithmetic as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, a dot, a one- or two-digit month, a dot, a one- or two-digit day.
DOTTED_DATE_PATTERN = r"^[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}$"
DOTTED_DATE_FORMAT = "yyyy.M.d"

SPAN_START = dt.date(2018, 1, 1)
SPAN_END = dt.date(2024, 12, 1)


def parse_dotted_date(text: Column) -> Column:
    """Parse ``yyyy.M.d`` text (padded or not) into a date; NULL if it is not a real date."""
    return F.when(text.rlike(DOTTED_DATE_PATTERN), F.try_to_date(text, DOTTED_DATE_FORMAT))


def month_start(day: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(day), "month")


def decode_year_month(value: Column) -> Column:
    """Decode ``year + month/100`` numbers into the first day of that month.

    The number goes through ``decimal(12,2)`` first, so ``2018.1`` is read as
    ``2018.10`` (October) rather than as a second January. Months outside
    1..12 give NULL.
    """
    dec = value.cast("decimal(12,2)")
    year = F.floor(dec)
    month = ((dec - year) * 100).cast("int")
    return F.when(
        month.between(1, 12) & year.between(1, 9999),
        F.make_date(year.cast("int"), month, F.lit(1)),
    )


def month_sequence(start: Column, end: Column) -> Column:
    """Array of month starts from ``start`` to ``end`` inclusive."""
    return F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))


def span_months(start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> Column:
    """Array column of the month starts of a fixed span."""
    return month_sequence(F.lit(start), F.lit(end))


def shift_years(day: Column, years: Column | int) -> Column:
    """Move a date by whole years (29 February becomes 28 February)."""
    years_col = years if isinstance(years, Column) else F.lit(years)
    return F.add_months(day, years_col * 12)
