-- uses: priced_bars
SELECT symbol, trade_date, close_price,
    max(close_price) OVER year AS high_52w, min(close_price) OVER year AS low_52w,
    coalesce(close_price > max(close_price) OVER earlier, false) AS is_new_high,
    coalesce(close_price < min(close_price) OVER earlier, false) AS is_new_low
FROM priced_bars
WINDOW by_symbol AS (PARTITION BY symbol ORDER BY trade_date),
    year AS (by_symbol RANGE INTERVAL 363 DAY PRECEDING),
    earlier AS (by_symbol RANGE BETWEEN INTERVAL 363 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
