-- uses: first_price_build, recent_price_build
WITH mark AS (SELECT max(trade_date) FROM first_price_build)
SELECT *, 1 AS run_no FROM first_price_build WHERE (FROM mark) IS NOT NULL
UNION ALL
SELECT *, 2 FROM recent_price_build WHERE trade_date > (FROM mark) OR (FROM mark) IS NULL
