"""Approximate distinct counts with HyperLogLog in a single pass, shuffling only the sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
)

from marketmart.datasets import STOCKS
from marketmart.models.staging import filter_non_null_keys
from marketmart.operators.daily import global_date_window
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import Warehouse

# 2 ** 14 registers give a standard error of 0.8 percent and use at most 16 KB.
LOG2_REGISTERS = 14
MONTHLY_SKETCH_SCHEMA = {"load_month": "date", "n_rows": "bigint", "bars": "binary"}


def _hll_sketch(column: Column) -> Column:
    return hll_sketch_agg(column, LOG2_REGISTERS)


def store_monthly_sketches(warehouse: Warehouse, stock_prices: DataFrame) -> Table:
    """Store the row count and an HLL sketch of distinct bars for each load month."""
    month = trunc(col("loaded_at").cast("date"), "month").alias("load_month")
    table = warehouse.table("audit/monthly_bar_sketches", MONTHLY_SKETCH_SCHEMA)
    table.replace(
        filter_non_null_keys(stock_prices, STOCKS)
        .groupBy(month)
        .agg(
            count("*").alias("n_rows"),
            _hll_sketch(xxhash64("symbol", "date")).alias("bars"),
        )
    )
    return table


def compute_coverage_growth(sketches: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct bars."""
    cumulative_sketch = hll_union_agg("bars").over(global_date_window("load_month"))
    return sketches.select(
        "load_month",
        "n_rows",
        hll_sketch_estimate("bars").alias("approx_bars"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_bars_to_date"),
    )


def estimate_distinct_bars(
    sketches: DataFrame, first_month: date, last_month: date
) -> int:
    """Estimate the distinct bars loaded in a range of months without scanning the raw rows."""
    in_range_df = sketches.filter(col("load_month").between(first_month, last_month))
    return in_range_df.agg(hll_sketch_estimate(hll_union_agg("bars"))).first()[0]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(name)).alias("n_nulls"),
            # Hash first to support every data type and count empty strings, which sketches ignore.
            hll_sketch_estimate(
                _hll_sketch(when(isnotnull(name), xxhash64(name)))
            ).alias("approx_distinct"),
        )
        for name in df.columns
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
