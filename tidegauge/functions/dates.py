"""Column expressions for calendar periods.

Periods are indexed by consecutive integers, so the next period is always ``n + 1`` and the
same operators work for days, weeks, months and quarters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_add,
    datediff,
    expr,
    floor,
    lit,
    month,
    substring,
    trunc,
    when,
    year,
)

from tidegauge.functions.columns import ColumnOrName, as_column

_MONTHS_PER_PERIOD = {"monthly": 1, "quarterly": 3}
_DAYS_PER_PERIOD = {"daily": 1, "weekly": 7}
_EPOCH_MONDAY = "DATE '1970-01-05'"


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def to_epoch_month(day: ColumnOrName) -> Column:
    """Convert a date to the number of calendar months since January 1970."""
    return year(day) * 12 + month(day) - (1970 * 12 + 1)


def from_epoch_month(number: ColumnOrName) -> Column:
    """Convert a ``to_epoch_month`` index to the first day of that month."""
    return add_months(expr("DATE '1970-01-01'"), as_column(number))


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar months, ignoring the day of the month."""
    return to_epoch_month(end) - to_epoch_month(start)


def period_number(day: ColumnOrName, frequency: str) -> Column:
    """Return the day, week, month or quarter index of ``day``. Weeks start on Monday."""
    if frequency in _MONTHS_PER_PERIOD:
        epoch_offset = to_epoch_month(day)
        period_length = _MONTHS_PER_PERIOD[frequency]
    else:
        epoch_offset = datediff(day, expr(_EPOCH_MONDAY))
        period_length = _DAYS_PER_PERIOD[frequency]
    return (
        epoch_offset
        if period_length == 1
        else floor(epoch_offset / period_length).cast("int")
    )


def period_date(number: ColumnOrName, frequency: str) -> Column:
    """Convert a ``period_number`` index to the first day of that period."""
    if frequency in _MONTHS_PER_PERIOD:
        return from_epoch_month(as_column(number) * _MONTHS_PER_PERIOD[frequency])
    return date_add(
        expr(_EPOCH_MONDAY), as_column(number) * _DAYS_PER_PERIOD[frequency]
    )


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse the first ten characters as a YYYY-MM-DD date; return null if invalid."""
    prefix = substring(text, 1, 10)
    return when(prefix.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), prefix.try_cast("date"))


def parse_month_prefix(text: ColumnOrName) -> Column:
    """Parse a YYYY-MM prefix as the first day of that month; return null if invalid."""
    return parse_date_prefix(concat(substring(text, 1, 7), lit("-01")))
