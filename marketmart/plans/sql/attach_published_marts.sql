-- uses: stg_stock_prices, stg_econ_indicators, fct_daily_prices, fct_econ_readings
-- uses: dim_company, dim_time
WITH all_rows (table_name, day, amount) AS (
    SELECT 'stg_stock_prices', trade_date, close_price::DECIMAL(38, 8) FROM stg_stock_prices
    UNION ALL SELECT 'stg_econ_indicators', observation_date, observation_value
    FROM stg_econ_indicators
    UNION ALL SELECT 'fct_daily_prices', trade_date, moving_avg_20d FROM fct_daily_prices
    UNION ALL SELECT 'fct_econ_readings', observation_date, change_from_prev FROM fct_econ_readings
    UNION ALL SELECT 'dim_company', valid_from::DATE, NULL FROM dim_company
    UNION ALL SELECT 'dim_time', date_day, NULL FROM dim_time
)
SELECT table_name, date_trunc('month', day)::DATE AS month_start, count(*) AS n_rows,
    sum(amount) AS control_total
FROM all_rows
GROUP BY ALL
