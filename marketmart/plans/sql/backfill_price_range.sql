-- uses: fct_daily_prices, first_price_build
SELECT *, true AS rebuilt
FROM fct_daily_prices
WHERE trade_date BETWEEN DATE '2026-03-01' AND DATE '2026-04-30'
UNION ALL
SELECT *, false
FROM first_price_build
WHERE (trade_date BETWEEN DATE '2026-03-01' AND DATE '2026-04-30') IS NOT TRUE
