-- uses: priced_bars
WITH islands AS (
    SELECT *,
        bar_no - row_number() OVER (PARTITION BY symbol, close_price ORDER BY bar_no) AS island
    FROM priced_bars
)
SELECT symbol, close_price, min(trade_date) AS first_date, max(trade_date) AS last_date,
    count(*) AS n_bars
FROM islands
GROUP BY symbol, close_price, island
HAVING n_bars >= 5
