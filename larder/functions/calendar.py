"""Calendar arithmetic on date columns, independent of locale and time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = "January February March April May June July August September October November December".split()


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from `start` to `end`, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def day_sequence(start: Column, end: Column) -> Column:
    """Return an array of dates from `start` to `end`, inclusive, or null if the range is empty."""
    epoch_days = F.sequence(F.unix_date(start), F.unix_date(end))
    return F.when(
        start <= end,
        F.transform(epoch_days, lambda epoch_day: F.date_from_unix_date(epoch_day)),
    )


def _to_date_literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE'{day.isoformat()}'" for day in days)


def day_array(days: Iterable[date]) -> Column:
    """Return the dates as an array literal."""
    return F.expr(f"array({_to_date_literals(days)})").cast("array<date>")


def is_in_days(column: str, days: Iterable[date]) -> Column:
    """Build an IN predicate on a date column that supports partition pruning and pushdown."""
    literals = _to_date_literals(days)
    return F.expr(f"`{column}` IN ({literals})") if literals else F.lit(False)


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the calendar dimension attributes for a date.

    Weekdays are numbered from Monday = 1. Weeks of a month or quarter are seven-day periods counted from
    its first day. The week of the year is the ISO week, while the year is the calendar year.
    """
    weekday = F.weekday(day) + 1
    day_of_quarter = F.datediff(day, F.trunc(day, "quarter")) + 1
    return {
        "day_week": weekday,
        "day_month": F.dayofmonth(day),
        "day_quarter": day_of_quarter,
        "day_year": F.dayofyear(day),
        "day_name": F.element_at(F.lit(DAY_NAMES), weekday),
        "week_month": F.ceil(F.dayofmonth(day) / 7).cast("int"),
        "week_quarter": F.ceil(day_of_quarter / 7).cast("int"),
        "week_year": F.weekofyear(day),
        "month_quarter": (F.month(day) - 1) % 3 + 1,
        "month_year": F.month(day),
        "month_name": F.element_at(F.lit(MONTH_NAMES), F.month(day)),
        "quarter_year": F.quarter(day),
        "quarter_name": F.concat(F.lit("Q"), F.quarter(day).cast("string")),
        "year": F.year(day),
    }
