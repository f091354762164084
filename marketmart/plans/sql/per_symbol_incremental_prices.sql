-- uses: continued_price_build, first_price_build
SELECT c.*, CASE WHEN f.symbol IS NULL THEN 2 ELSE 1 END AS run_no
FROM continued_price_build AS c
LEFT JOIN first_price_build AS f USING (symbol, trade_date)
