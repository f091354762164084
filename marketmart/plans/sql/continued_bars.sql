-- uses: first_price_build, stg_stock_prices
SELECT * FROM (
    SELECT symbol, trade_date, COLUMNS('_price$'), volume, NULL AS loaded_at FROM first_price_build
    UNION ALL
    SELECT s.*
    FROM stg_stock_prices AS s
    LEFT JOIN (SELECT symbol, max(trade_date) AS mark FROM first_price_build GROUP BY ALL)
        USING (symbol)
    WHERE mark IS NULL OR trade_date > mark
)
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
