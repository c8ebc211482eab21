"""Month/day/year date parsing and weekday names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    substring_index,
    try_make_timestamp_ntz,
    weekday,
    when,
)

from tallymill.arguments import ColumnOrName, as_column

# Weekday names in dispatch reports, Monday first. Downstream consumers expect THR for Thursday.
WEEKDAYS = ("MON", "TUE", "WED", "THR", "FRI", "SAT", "SUN")

_MONTH_DAY_YEAR = r"\A[0-9]{1,4}/[0-9]{1,4}/(?!0+\z)[0-9]{1,4}\z"


def parse_mdy(text: ColumnOrName) -> Column:
    """Parse a month/day/year string as a date, or return null if it is invalid.

    Zero padding is optional. The year is taken literally and must be at least 1: ``23`` is AD 23.
    """
    text = as_column(text)
    month, day, year = (
        substring_index(substring_index(text, "/", position), "/", -1).try_cast("int")
        for position in (1, 2, 3)
    )
    zero = lit(0)
    timestamp = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(text.rlike(_MONTH_DAY_YEAR), timestamp.cast("date"))


def weekday_name(day_index: ColumnOrName, labels: Sequence[str] = WEEKDAYS) -> Column:
    """Return the weekday name for an index, where Monday is 0."""
    if len(labels) != 7:
        raise ValueError(f"a week needs 7 labels, got {len(labels)}")
    return get(lit(list(labels)), as_column(day_index))


def weekday_label(date: ColumnOrName, labels: Sequence[str] = WEEKDAYS) -> Column:
    """Return the weekday name for a date."""
    return weekday_name(weekday(date), labels)
