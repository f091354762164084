-- uses: stg_stock_prices, stg_econ_indicators, fct_daily_prices, fct_econ_readings
WITH flagged (model_name, column_name, entity_id, record_date, is_null) AS (
    SELECT 'stg_stock_prices', unnest(['symbol', 'trade_date', 'close_price']), symbol, trade_date,
        unnest([symbol IS NULL, trade_date IS NULL, close_price IS NULL])
    FROM stg_stock_prices
    UNION ALL
    SELECT 'fct_daily_prices', unnest(['symbol', 'trade_date', 'daily_return_pct']),
        symbol, trade_date, unnest([symbol IS NULL, trade_date IS NULL, daily_return_pct IS NULL])
    FROM fct_daily_prices
    UNION ALL
    SELECT 'stg_econ_indicators', unnest(['series_id', 'observation_date', 'observation_value']),
        series_id, observation_date,
        unnest([series_id IS NULL, observation_date IS NULL, observation_value IS NULL])
    FROM stg_econ_indicators
    UNION ALL
    SELECT 'fct_econ_readings', unnest(['series_id', 'observation_date']),
        series_id, observation_date, unnest([series_id IS NULL, observation_date IS NULL])
    FROM fct_econ_readings
)
SELECT * EXCLUDE (is_null) FROM flagged WHERE is_null
