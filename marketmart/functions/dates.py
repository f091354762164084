"""Calendar attributes and weekday arithmetic."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    floor,
    least,
    lit,
    month,
    pmod,
    quarter,
    rpad,
    unix_date,
    weekday,
    when,
    year,
)

ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
NAME_WIDTH = 9
# Weekday of the ``unix_date`` epoch, 1970-01-01, where Monday is 0.
EPOCH_WEEKDAY = 3


def parse_strict_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null if invalid. A plain cast would also accept ``2026-06``."""
    return when(text.rlike(rf"\A{ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_parts(day: Column) -> dict[str, Column]:
    return {
        "date_year": year(day),
        "date_month": month(day),
        "day_of_month": dayofmonth(day),
        "date_quarter": quarter(day),
    }


def day_of_week(day: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def day_month_names(day: Column, pad: bool = True) -> dict[str, Column]:
    """Return full English day and month names, blank-padded by default like SQL's ``TO_CHAR``."""
    names = {
        "day_name": date_format(day, "EEEE"),
        "month_name": date_format(day, "MMMM"),
    }
    return {
        key: rpad(name, NAME_WIDTH, " ") if pad else name for key, name in names.items()
    }


def is_weekend(day: Column) -> Column:
    return weekday(day) >= 5


def weekend_flags(day: Column) -> dict[str, Column]:
    """Return weekend and trading-day flags. Every weekday is a trading day, including holidays."""
    return {"is_weekend": is_weekend(day), "is_trading_day": ~is_weekend(day)}


def weekday_number(day: Column) -> Column:
    """Return a consecutive Monday-to-Friday index. Weekend dates map to the next Monday."""
    weeks = floor((unix_date(day) + EPOCH_WEEKDAY) / 7)
    return (weeks * 5 + least(weekday(day), lit(5))).cast("int")


def date_from_weekday_number(weekday_index: Column) -> Column:
    """Convert a ``weekday_number`` back to its Monday-to-Friday date."""
    epoch_day = (
        floor(weekday_index / 5) * 7 + pmod(weekday_index, lit(5)) - EPOCH_WEEKDAY
    )
    return date_from_unix_date(epoch_day.cast("int"))


def month_number(day: Column) -> Column:
    """Return a consecutive calendar month index."""
    return year(day) * 12 + month(day)
