WITH ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, date
        ORDER BY loaded_at, extract_date NULLS FIRST, open_price NULLS FIRST,
            high_price NULLS FIRST, low_price NULLS FIRST, close_price NULLS FIRST
    ) AS position
    FROM stock_prices
    WHERE symbol IS NOT NULL AND date IS NOT NULL
)
SELECT symbol, date AS trade_date,
    first(close_price ORDER BY position) AS first_close,
    last(close_price ORDER BY position) AS final_close,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS final_loaded_at,
    round(
        (100 * (final_close - first_close) * 10000::HUGEINT)::HUGEINT * 100000
        // nullif(first_close * 10000::HUGEINT, 0)::HUGEINT * 0.00001, 4
    )::DECIMAL(22, 4) AS change_pct
FROM ordered
GROUP BY symbol, date
HAVING first_close IS DISTINCT FROM final_close
