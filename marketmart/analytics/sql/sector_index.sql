-- uses: classified_bars
SELECT sector, trade_date, count(*) AS n_symbols, avg(simple_return) AS mean_return,
    100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY trade_date) AS index_level
FROM classified_bars
WHERE sector IS NOT NULL AND bar_no > 1
GROUP BY sector, trade_date
