-- uses: incremental_daily_prices, incremental_econ_readings, fct_daily_prices, fct_econ_readings
SELECT 'stocks' AS dataset, f.symbol AS entity_id, f.trade_date AS record_date,
    CASE
        WHEN run_no IS NULL THEN 'missing'
        WHEN (f.open_price, f.high_price, f.low_price, f.close_price, f.volume) IS DISTINCT FROM
            (i.open_price, i.high_price, i.low_price, i.close_price, i.volume) THEN 'stale_value'
        ELSE 'wrong_metric'
    END AS problem
FROM (FROM fct_daily_prices EXCEPT SELECT * EXCLUDE (run_no) FROM incremental_daily_prices) AS f
LEFT JOIN incremental_daily_prices AS i
    ON f.symbol IS NOT DISTINCT FROM i.symbol AND f.trade_date IS NOT DISTINCT FROM i.trade_date
UNION ALL
SELECT 'econ', f.series_id, f.observation_date,
    CASE
        WHEN run_no IS NULL THEN 'missing'
        WHEN f.observation_value IS DISTINCT FROM i.observation_value THEN 'stale_value'
        ELSE 'wrong_metric'
    END
FROM (FROM fct_econ_readings EXCEPT SELECT * EXCLUDE (run_no) FROM incremental_econ_readings) AS f
LEFT JOIN incremental_econ_readings AS i
    ON f.series_id IS NOT DISTINCT FROM i.series_id
    AND f.observation_date IS NOT DISTINCT FROM i.observation_date
