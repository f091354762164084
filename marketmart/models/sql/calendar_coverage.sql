-- uses: dim_time, stg_stock_prices, stg_econ_indicators
SELECT * EXCLUDE (n_bars, n_readings),
    coalesce(n_bars, 0) AS n_stocks_rows, coalesce(n_readings, 0) AS n_econ_rows
FROM dim_time
FULL JOIN (
    SELECT trade_date AS date_day, count(*) AS n_bars FROM stg_stock_prices GROUP BY ALL
) USING (date_day)
FULL JOIN (
    SELECT observation_date AS date_day, count(*) AS n_readings
    FROM stg_econ_indicators GROUP BY ALL
) USING (date_day)
WHERE date_day IS NOT NULL
