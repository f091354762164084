-- uses: fct_daily_prices, company_rows, readings
SELECT sector,
    CASE
        WHEN observation_value IS NULL THEN 'unknown'
        WHEN observation_value < 0 THEN 'inverted'
        ELSE 'normal'
    END AS regime,
    count(*) AS n_bars, count(*) FILTER (daily_return_pct > 0) AS n_up,
    round(
        (sum(daily_return_pct) * 10000::HUGEINT)::HUGEINT * 1000000000
        // nullif(n_bars * 10000::HUGEINT, 0)::HUGEINT * 0.000000001, 8
    )::DECIMAL(26, 8) AS mean_return_pct
FROM fct_daily_prices AS f
ASOF LEFT JOIN company_rows AS c
    ON f.symbol = c.symbol AND trade_date + INTERVAL 1 DAY > snapshot_at
ASOF LEFT JOIN (FROM readings WHERE series_id = 'SPREAD_D') ON trade_date >= observation_date
WHERE f.symbol IS NOT NULL AND trade_date IS NOT NULL AND daily_return_pct IS NOT NULL
GROUP BY sector, regime
