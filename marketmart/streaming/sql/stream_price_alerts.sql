SELECT DISTINCT symbol, date AS trade_date,
    CASE WHEN close_price > open_price THEN 'up' ELSE 'down' END AS direction, label
FROM stock_prices
JOIN tracked_entities ON dataset = 'stocks' AND entity_id = symbol
WHERE date IS NOT NULL AND open_price > 0 AND close_price > 0
    AND 20 * abs(close_price - open_price) >= open_price
