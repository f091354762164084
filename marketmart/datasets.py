"""Definitions of the warehouse's two time series datasets, so the same jobs can process both."""

from dataclasses import dataclass
from datetime import date

from marketmart import schemas

BENCHMARK_SYMBOL = "MKT_ALL"

YIELD_SPREAD_SERIES = "SPREAD_D"
OUTPUT_SERIES = "OUTPUT_Q"
UNEMPLOYMENT_SERIES = "JOBLESS_M"
PRICE_LEVEL_SERIES = "PRICES_M"
HEADLINE_SERIES = (
    YIELD_SPREAD_SERIES,
    OUTPUT_SERIES,
    UNEMPLOYMENT_SERIES,
    PRICE_LEVEL_SERIES,
    "POLICY_M",
    "HOMES_M",
)


@dataclass(frozen=True, eq=False)
class Dataset:
    """Table names, columns and window sizes for one feed, from raw table to fact table.

    ``lookback_days`` is how far before its watermark a table-wide incremental run reads.
    ``context_rows`` is the number of preceding rows per entity that the metrics can depend on.
    ``context_days`` covers that many rows for most entities; it only affects performance.
    """

    name: str
    raw_table: str
    staging_model: str
    fact_model: str
    fact_schema: schemas.Schema
    entity: str
    day: str
    raw_values: tuple[str, ...]
    values: tuple[str, ...]
    lookback_days: int
    context_rows: int
    context_days: int

    @property
    def key(self) -> list[str]:
        """The key columns that define the grain of the staging model and the fact table."""
        return [self.entity, self.day]

    @property
    def raw_schema(self) -> schemas.Schema:
        return schemas.INPUTS[self.raw_table]

    @property
    def metrics(self) -> list[str]:
        """The fact table's derived columns."""
        return [
            name for name in self.fact_schema if name not in (*self.key, *self.values)
        ]

    def context_start(self, day: date) -> date:
        """Return the date ``context_days`` before ``day``, enough history for most entities."""
        return date.fromordinal(max(day.toordinal() - self.context_days, 1))


STOCKS = Dataset(
    name="stocks",
    raw_table="stock_prices",
    staging_model="stg_stock_prices",
    fact_model="fct_daily_prices",
    fact_schema=schemas.FCT_DAILY_PRICES,
    entity="symbol",
    day="trade_date",
    raw_values=tuple(schemas.BAR_VALUES),
    values=tuple(schemas.BAR_VALUES),
    lookback_days=30,
    context_rows=19,
    context_days=45,
)
ECON = Dataset(
    name="econ",
    raw_table="econ_indicators",
    staging_model="stg_econ_indicators",
    fact_model="fct_econ_readings",
    fact_schema=schemas.FCT_ECON_READINGS,
    entity="series_id",
    day="observation_date",
    raw_values=("value",),
    values=("observation_value",),
    lookback_days=7,
    context_rows=1,
    context_days=100,
)
DATASETS = (STOCKS, ECON)
