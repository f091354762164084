-- uses: bars
SELECT *,
    row_number() OVER by_symbol AS bar_no,
    lag(close_price) OVER by_symbol AS previous_close,
    close_price / previous_close - 1 AS simple_return,
    CASE WHEN bar_no > 1 THEN least(greatest(simple_return, -0.2), 0.2) END AS clipped_return
FROM bars
WHERE close_price > 0
WINDOW by_symbol AS (PARTITION BY symbol ORDER BY trade_date)
