-- uses: fct_daily_prices
SELECT * FROM fct_daily_prices WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
