-- uses: priced_bars, current_companies
WITH returns AS (FROM priced_bars JOIN current_companies USING (symbol) WHERE bar_no > 1)
SELECT a.symbol, b.symbol AS peer, industry, count(*)::INT AS n_days,
    corr(a.simple_return, b.simple_return) AS correlation
FROM returns AS a
JOIN returns AS b USING (industry, trade_date)
WHERE a.symbol <> b.symbol
GROUP BY ALL
HAVING n_days >= 60
    AND min(a.simple_return) < max(a.simple_return)
    AND min(b.simple_return) < max(b.simple_return)
