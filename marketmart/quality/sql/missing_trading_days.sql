-- uses: dim_time
WITH trading_days AS (SELECT date_day AS date FROM dim_time WHERE is_trading_day),
present AS (
    SELECT symbol, date, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date
    FROM stock_prices
    SEMI JOIN trading_days USING (date)
    WHERE symbol IS NOT NULL
    GROUP BY symbol, date
)
SELECT symbol, min(d.date) AS gap_start, max(d.date) AS gap_end, count(*)::INT AS n_days
FROM present AS p
JOIN trading_days AS d ON d.date > p.date AND d.date < p.next_date
GROUP BY symbol, p.date
