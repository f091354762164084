-- uses: stg_stock_prices
SELECT * EXCLUDE (loaded_at),
    close_price - open_price AS daily_change,
    round(
        (100 * daily_change * 10000::HUGEINT)::HUGEINT * 100000
        // nullif(open_price * 10000::HUGEINT, 0)::HUGEINT * 0.00001, 4
    )::DECIMAL(22, 4) AS daily_return_pct,
    close_price - lag(close_price) OVER by_symbol AS price_change_from_prev,
    round(
        (sum(close_price) OVER last_5 * 10000::HUGEINT)::HUGEINT * 1000000000
        // nullif(count(close_price) OVER last_5 * 10000::HUGEINT, 0)::HUGEINT * 0.000000001, 8
    )::DECIMAL(16, 8) AS moving_avg_5d,
    round(
        (sum(close_price) OVER last_20 * 10000::HUGEINT)::HUGEINT * 1000000000
        // nullif(count(close_price) OVER last_20 * 10000::HUGEINT, 0)::HUGEINT * 0.000000001, 8
    )::DECIMAL(16, 8) AS moving_avg_20d
FROM stg_stock_prices
WINDOW by_symbol AS (PARTITION BY symbol ORDER BY trade_date NULLS LAST),
    last_5 AS (by_symbol ROWS 4 PRECEDING),
    last_20 AS (by_symbol ROWS 19 PRECEDING)
