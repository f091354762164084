"""The calendar dimension."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from marketmart.functions import dates
from marketmart.schemas import DIM_TIME

FIRST_DAY = date(2020, 1, 1)
N_DAYS = 3650
LAST_DAY = FIRST_DAY + timedelta(N_DAYS - 1)


def date_spine(
    spark: SparkSession, start: date = FIRST_DAY, n_days: int = N_DAYS
) -> DataFrame:
    """Generate consecutive dates in a ``date_day`` column."""
    offsets = spark.range(0, n_days, numPartitions=1)
    return offsets.select(date_add(lit(start), col("id").cast("int")).alias("date_day"))


def dim_time(
    spark: SparkSession, start: date = FIRST_DAY, n_days: int = N_DAYS
) -> DataFrame:
    """Build one row per day with date parts, day and month names, and weekend flags."""
    day = col("date_day")
    attributes = {
        **dates.date_parts(day),
        "day_of_week": dates.day_of_week(day),
        **dates.day_month_names(day),
        **dates.weekend_flags(day),
    }
    return date_spine(spark, start, n_days).withColumns(attributes).select(*DIM_TIME)
