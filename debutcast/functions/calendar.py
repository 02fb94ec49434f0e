"""Date arithmetic for sales weeks, launch months and the 4-4-5 fiscal calendar.

Months and periods are numbered consecutively (``month_index``, ``period_index``), so the
time since launch is a subtraction and no job has to join a calendar table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    datediff,
    floor,
    least,
    lit,
    pmod,
    trunc,
    unix_date,
    when,
    year,
)

# Launches are planned and evaluated over their first six months or fiscal periods.
HORIZON_MONTHS = 6

# Default year for interpreting launch week numbers.
BASE_YEAR = 2024

# A reference Monday that starts a fiscal year. All fiscal years are assumed to have 52 weeks.
FISCAL_ANCHOR = date(2025, 2, 3)
DAYS_PER_QUARTER = 91
DAYS_PER_SHORT_PERIOD = 28


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def week_index(monday: Column | str) -> Column:
    """Return a sequential week index."""
    return floor(unix_date(monday) / 7).cast("int")


def first_sales_week_start(month_start: Column | str) -> Column:
    """Return the Monday that starts the month's first sales week."""
    return week_start(date_add(month_start, 6))


def month_index(day: Column | str) -> Column:
    """Return a sequential calendar month index."""
    return year(day) * 12 + F.month(day)


def month_after_launch(launch_date: Column | str, months: Column | str) -> Column:
    """Return the first day of the month that is ``months`` after the launch month."""
    return add_months(trunc(launch_date, "month"), months)


def week_to_month(week: Column, base_year: int = BASE_YEAR) -> Column:
    """Return the month number in which a week starts, with week 1 starting on 1 January."""
    return F.month(date_add(lit(date(base_year, 1, 1)), (week - 1) * 7))


def wrapped_month_offset(month: Column, launch_month: Column) -> Column:
    """Return the months since launch when only month numbers are known.

    A month more than six months before the launch month is assumed to be in the next year.
    A closer one is treated as a sale before the planned launch and gets a negative offset.
    """
    offset = month - launch_month
    return when(offset < -6, offset + 12).otherwise(offset)


def period_index(day: Column | str, anchor: date = FISCAL_ANCHOR) -> Column:
    """Return a sequential fiscal period index that is 0 at ``anchor``."""
    days = datediff(day, lit(anchor))
    period_in_quarter = floor(pmod(days, DAYS_PER_QUARTER) / DAYS_PER_SHORT_PERIOD)
    return (floor(days / DAYS_PER_QUARTER) * 3 + least(period_in_quarter, lit(2))).cast(
        "int"
    )


def period_start_date(index: Column, anchor: date = FISCAL_ANCHOR) -> Column:
    """Return the Monday that starts the given fiscal period."""
    days = floor(index / 3) * DAYS_PER_QUARTER + pmod(index, 3) * DAYS_PER_SHORT_PERIOD
    return date_add(lit(anchor), days.cast("int"))


def period_number(index: Column) -> Column:
    """Return the period number within its fiscal year (1 to 12)."""
    return pmod(index, 12) + 1


def weeks_in_period(index: Column) -> Column:
    """Return the period length in weeks: 5 for the last period of a quarter, otherwise 4."""
    return when(pmod(index, 3) == 2, 5).otherwise(4)


def fiscal_year_start(index: Column, anchor: date = FISCAL_ANCHOR) -> Column:
    """Return the Monday that starts the fiscal year containing the given period."""
    return period_start_date(index - pmod(index, 12), anchor)
