-- uses: earlier_prices
SELECT *
FROM stock_prices
WHERE date >= (SELECT max(date) - 30 FROM earlier_prices)
    OR (SELECT max(date) FROM earlier_prices) IS NULL
