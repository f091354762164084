-- uses: dim_time
WITH present AS (
    SELECT DISTINCT symbol, date_day
    FROM stock_prices
    JOIN dim_time ON date_day = date AND is_trading_day
    WHERE symbol IS NOT NULL
),
listed AS (
    SELECT symbol, date_day
    FROM (SELECT symbol, min(date_day) AS born, max(date_day) AS gone FROM present GROUP BY symbol)
    JOIN dim_time ON is_trading_day AND date_day BETWEEN born AND gone
)
SELECT date_day, count(*) AS n_listed, count(present.symbol) AS n_trading
FROM listed
LEFT JOIN present USING (symbol, date_day)
GROUP BY date_day
HAVING 5 * n_trading < n_listed
