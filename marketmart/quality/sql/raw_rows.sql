SELECT 'stocks' AS dataset, symbol AS entity_id, date, loaded_at, close_price AS amount,
    [open_price, high_price, low_price, close_price, volume]::VARCHAR AS content
FROM stock_prices
UNION ALL
SELECT 'econ', series_id, date, loaded_at, value, [value]::VARCHAR FROM econ_indicators
