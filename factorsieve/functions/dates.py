"""Calendar helpers."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_add, dayofmonth, lit, trunc

from factorsieve.conventions import PUBLICATION_LAG_DAYS


def subtract_months(day: date, months: int) -> date:
    """Subtract months from a date, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    month = month_index + 1
    return date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return trunc(date_col, "month")


def day_of_month_bit(date_col: Column | str) -> Column:
    """Return a bit flag for the day of the month. OR the flags together to get a bitmask of a month's days."""
    return call_function("shiftleft", lit(1), dayofmonth(date_col) - 1)


def quarter_start(date_col: Column | str) -> Column:
    """Return the first day of the calendar quarter, which identifies an earnings season."""
    return trunc(date_col, "quarter")


def publication_date(fiscal_quarter: Column | str = "fiscal_quarter") -> Column:
    """Return the date from which a quarter's figures are treated as publicly available."""
    return date_add(fiscal_quarter, PUBLICATION_LAG_DAYS)
