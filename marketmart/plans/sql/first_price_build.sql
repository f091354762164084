-- uses: earlier_prices AS stock_prices, fct_daily_prices
SELECT * FROM fct_daily_prices
