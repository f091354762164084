-- uses: stg_stock_prices
SELECT * EXCLUDE (loaded_at)
FROM stg_stock_prices
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
