-- uses: fct_daily_prices, first_price_build
SELECT merged.*,
    CASE
        WHEN target.symbol IS NULL THEN 'inserted'
        WHEN merged IS DISTINCT FROM target THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM fct_daily_prices AS merged
LEFT JOIN first_price_build AS target USING (symbol, trade_date)
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
