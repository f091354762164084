-- uses: reloaded_prices AS stock_prices, reloaded_indicators AS econ_indicators
-- uses: seed_snapshot AS company_lists, stg_stock_prices, stg_econ_indicators
-- uses: fct_daily_prices, fct_econ_readings, dim_company, dim_time, quality_report
WITH relations (table_name, n_rows, total) AS (
    SELECT 'stock_prices', count(*), sum(close_price)::DECIMAL(38, 8) FROM stock_prices
    UNION ALL SELECT 'econ_indicators', count(*), sum(value)::DECIMAL(38, 8) FROM econ_indicators
    UNION ALL SELECT 'companies', count(*), NULL FROM company_lists
    UNION ALL SELECT 'snap_company', count(*), NULL FROM dim_company
    UNION ALL SELECT 'dim_company', count(*), NULL FROM dim_company
    UNION ALL SELECT 'dim_time', count(*), NULL FROM dim_time
    UNION ALL SELECT 'stg_stock_prices', count(*), sum(close_price)::DECIMAL(38, 8)
    FROM stg_stock_prices
    UNION ALL SELECT 'stg_econ_indicators', count(*), sum(observation_value)::DECIMAL(38, 8)
    FROM stg_econ_indicators
    UNION ALL SELECT 'fct_daily_prices', count(*), sum(moving_avg_20d) FROM fct_daily_prices
    UNION ALL SELECT 'fct_econ_readings', count(*), sum(change_from_prev)::DECIMAL(38, 8)
    FROM fct_econ_readings
)
SELECT table_name, n_rows, total AS control_total, coalesce(sum(failures), 0)::BIGINT AS failures
FROM relations
LEFT JOIN quality_report ON model_name = table_name
GROUP BY ALL
