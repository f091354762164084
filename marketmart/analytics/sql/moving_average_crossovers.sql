-- uses: priced_bars
WITH states AS (
    SELECT *, lead(close_price, 20) OVER by_symbol AS later_close,
        CASE sign(
            4 * sum(close_price) OVER (by_symbol ROWS 4 PRECEDING)
            - sum(close_price) OVER (by_symbol ROWS 19 PRECEDING)
        ) WHEN 1 THEN 'up' WHEN -1 THEN 'down' END AS direction
    FROM priced_bars
    WINDOW by_symbol AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, direction, close_price,
    round(
        (100 * (later_close - close_price) * 10000::HUGEINT)::HUGEINT * 100000
        // nullif(close_price * 10000::HUGEINT, 0)::HUGEINT * 0.00001, 4
    )::DECIMAL(22, 4)
        AS forward_return_pct
FROM states
WHERE bar_no >= 20 AND direction IS NOT NULL
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY trade_date)
