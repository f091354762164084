"""Joins and as-of lookups on tables with one row per calendar day.

These tables hold at most about 37,000 rows per century, regardless of the number of entities.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import last

from marketmart.runtime import broadcast_if_small, materialize


def global_date_window(date_col: str) -> WindowSpec:
    """Return an unpartitioned, date-ordered window for a table with at most one row per day."""
    return Window.orderBy(date_col)


def join_by_day(
    df: DataFrame, daily_df: DataFrame, date_col: str, how: str = "inner"
) -> DataFrame:
    """Join a table with at most one row per day, broadcasting if its materialized size allows."""
    return df.join(broadcast_if_small(materialize(daily_df)), date_col, how)


def values_as_of(days: DataFrame, changes: DataFrame, date_col: str) -> DataFrame:
    """Forward-fill the latest non-null value of each ``changes`` column to each day in ``days``.

    ``changes`` must have at most one row per day. The result has the same grain, which turns an
    as-of join into an equi-join on the date.
    """
    value_cols = [name for name in changes.columns if name != date_col]
    timeline = days.select(date_col).distinct().join(changes, date_col, "full")
    window = global_date_window(date_col).rowsBetween(Window.unboundedPreceding, 0)
    return timeline.select(
        date_col, *(last(name, True).over(window).alias(name) for name in value_cols)
    )
