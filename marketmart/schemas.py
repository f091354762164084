"""Schemas for the input tables and warehouse models.

A schema is an ordered mapping from column name to Spark SQL type, so schemas compose with ``|``
and can be inspected without a session.
"""

Schema = dict[str, str]

PRICE_TYPE = "decimal(12,4)"
READING_TYPE = "decimal(18,4)"
TIMESTAMP = "timestamp_ntz"

BAR_KEY = {"symbol": "string", "trade_date": "date"}
BAR_PRICES = {
    "open_price": PRICE_TYPE,
    "high_price": PRICE_TYPE,
    "low_price": PRICE_TYPE,
    "close_price": PRICE_TYPE,
}
BAR_VALUES = BAR_PRICES | {"volume": "bigint"}
READING_KEY = {"series_id": "string", "observation_date": "date"}
LOAD_METADATA = {"loaded_at": TIMESTAMP, "extract_date": "date"}
RUN_ENTITY = {"dataset": "string", "extract_date": "date", "entity_id": "string"}

COMPANY_ATTRIBUTES = {
    "company_name": "string",
    "sector": "string",
    "industry": "string",
    "market_cap_tier": "string",
}
COMPANY = {"symbol": "string"} | COMPANY_ATTRIBUTES
COMPANY_HISTORY = COMPANY | {"valid_from": TIMESTAMP, "valid_to": TIMESTAMP}

INPUTS: dict[str, Schema] = {
    "stock_prices": {"symbol": "string", "date": "date"} | BAR_VALUES | LOAD_METADATA,
    "econ_indicators": {"series_id": "string", "date": "date", "value": READING_TYPE}
    | LOAD_METADATA,
    "raw_objects": {"object_key": "string", "body": "string", "modified_at": TIMESTAMP},
    "feed_responses": {"response_id": "bigint"}
    | RUN_ENTITY
    | {"payload": "string", "http_status": "int", "fetched_at": TIMESTAMP},
    "company_lists": COMPANY | {"snapshot_at": TIMESTAMP},
    "company_csv": {"line_id": "bigint", "line_text": "string"},
    "tracked_entities": {"entity_id": "string", "dataset": "string", "label": "string"},
}

FCT_DAILY_PRICES = {
    **BAR_KEY,
    **BAR_VALUES,
    "daily_change": "decimal(13,4)",
    "daily_return_pct": "decimal(22,4)",
    "price_change_from_prev": "decimal(13,4)",
    "moving_avg_5d": "decimal(16,8)",
    "moving_avg_20d": "decimal(16,8)",
}
FCT_ECON_READINGS = {
    **READING_KEY,
    "observation_value": READING_TYPE,
    "prev_value": READING_TYPE,
    "change_from_prev": "decimal(19,4)",
    "pct_change_from_prev": "decimal(28,4)",
}
DIM_COMPANY = {"company_key": "string"} | COMPANY_HISTORY | {"is_current": "boolean"}
DIM_TIME = {
    "date_day": "date",
    "date_year": "int",
    "date_month": "int",
    "day_of_month": "int",
    "day_of_week": "int",
    "date_quarter": "int",
    "day_name": "string",
    "month_name": "string",
    "is_weekend": "boolean",
    "is_trading_day": "boolean",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
