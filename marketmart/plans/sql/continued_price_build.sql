-- uses: continued_bars AS stg_stock_prices, fct_daily_prices
SELECT * FROM fct_daily_prices
