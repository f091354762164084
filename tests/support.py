"""Test helpers for building small inputs and comparing results."""

import json
import math
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from marketmart.plain_sql import plain_sql
from marketmart.schemas import INPUTS, to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _make_arrow_column(values: list, data_type: str) -> pa.Array:
    """Build a typed Arrow array, accepting ISO strings for dates and timestamps and any number for decimals."""
    if data_type.startswith("decimal"):
        decimals = [
            None if v is None else Decimal(str(v)).quantize(Decimal("0.0001"))
            for v in values
        ]
        return pa.array(
            decimals, pa.decimal128(*map(int, re.findall(r"\d+", data_type)))
        )
    parse = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}.get(
        data_type
    )
    return pa.array(
        [parse(v) if parse and isinstance(v, str) else v for v in values],
        ARROW_TYPES[data_type],
    )


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    columns = enumerate(INPUTS[table_name].items())
    return pa.table(
        {
            c: _make_arrow_column([row[i] for row in rows], data_type)
            for i, (c, data_type) in columns
        }
    )


def make_input_df(spark, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(INPUTS[table_name])
    )


def write_inputs(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to `data_dir` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in INPUTS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def make_bar(symbol, day, close, loaded_at="2026-01-01 18:00", **overrides) -> tuple:
    """Build a raw price row; open, high and low default to the close."""
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    values = (
        prices
        | {"volume": 100, "loaded_at": loaded_at, "extract_date": None}
        | overrides
    )
    return (symbol, day, *values.values())


def make_observation(
    series_id, day, value, loaded_at="2026-01-01 18:00", extract_date=None
) -> tuple:
    return (series_id, day, value, loaded_at, extract_date)


def make_price_document(closes: dict, **overrides) -> str:
    """Build a price feed JSON document with the given close on each date."""
    fields = {
        "1. open": "12",
        "2. high": "13",
        "3. low": "11",
        "5. volume": "100",
    } | overrides
    entries = {day: fields | {"4. close": close} for day, close in closes.items()}
    return json.dumps({"About": {"ticker": "ignored"}, "Time Series (Daily)": entries})


def make_econ_document(observations: list[tuple]) -> str:
    entries = [{"date": day, "value": value} for day, value in observations]
    return json.dumps({"count": len(entries), "observations": entries}, indent=1)


def weekdays(start_date: str, n: int) -> list[date]:
    days = (
        date.fromisoformat(start_date) + timedelta(offset)
        for offset in range(2 * n + 7)
    )
    return [day for day in days if day.weekday() < 5][:n]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted rows to compare with literals: dates and timestamps as ISO strings, decimals as floats."""

    def normalize(value):
        if isinstance(value, date):
            return str(value)
        return float(value) if isinstance(value, Decimal) else value

    rows = df.select(*columns or df.columns).collect()
    return sorted((tuple(map(normalize, row)) for row in rows), key=_sort_key)


def get_write_plans(spark, output_dir: str, n_recent: int = 200) -> list[str]:
    """Return the physical plans of the session's recent writes under `output_dir`, oldest first."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    executions = store.executionsList(
        max(store.executionsCount() - n_recent, 0), n_recent
    )
    plans = [
        executions.apply(n).physicalPlanDescription() for n in range(executions.size())
    ]
    return [plan for plan in plans if f"Arguments: file:{output_dir}" in plan]


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table_name in INPUTS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def run_reference_sql(query_name: str, data_dir) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in `data_dir`."""
    return connect_duckdb(data_dir).sql(plain_sql(query_name)).to_arrow_table()


def build_return_matrix(data_dir) -> pd.DataFrame:
    """Pivot clipped returns by date and symbol, zero-filling gaps, for symbols with at least 60 returns."""
    returns = (
        run_reference_sql("priced_bars", data_dir)
        .to_pandas()
        .dropna(subset="clipped_return")
    )
    eligible_returns = returns[returns.groupby("symbol").symbol.transform("size") >= 60]
    return eligible_returns.pivot(
        index="trade_date", columns="symbol", values="clipped_return"
    ).fillna(0)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order, with a 1e-9 tolerance for doubles."""
    actual_table, expected_table = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(actual_table.schema, key=lambda f: f.type == pa.float64())
    ]
    actual_table, expected_table = actual_table.sort_by(
        sort_keys
    ), expected_table.sort_by(sort_keys)
    for column in actual_table.column_names:
        if not actual_table[column].equals(expected_table[column]):
            for n, pair in enumerate(
                zip(
                    actual_table[column].to_pylist(), expected_table[column].to_pylist()
                )
            ):
                assert _values_match(*pair), (
                    column,
                    actual_table.slice(n, 1).to_pylist(),
                    expected_table.slice(n, 1).to_pylist(),
                )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
