-- uses: not_null_violations, accepted_value_violations, dim_company, dim_time
WITH null_checks (model_name, column_names) AS (
    VALUES
        ('stg_stock_prices', ['symbol', 'trade_date', 'close_price']),
        ('stg_econ_indicators', ['series_id', 'observation_date', 'observation_value']),
        ('fct_daily_prices', ['symbol', 'trade_date', 'daily_return_pct']),
        ('fct_econ_readings', ['series_id', 'observation_date'])
),
counts AS (
    SELECT model_name, column_name, 'not_null' AS check_name, count(v.model_name) AS failures
    FROM (SELECT model_name, unnest(column_names) AS column_name FROM null_checks)
    LEFT JOIN not_null_violations AS v USING (model_name, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'dim_company', 'company_key', 'not_null', count(*) - count(company_key) FROM dim_company
    UNION ALL
    SELECT 'dim_company', 'symbol', 'not_null', count(*) - count(symbol) FROM dim_company
    UNION ALL
    SELECT 'dim_time', 'date_day', 'not_null', count(*) - count(date_day) FROM dim_time
    UNION ALL
    SELECT 'dim_company', 'company_key', 'unique', count(*)
    FROM (SELECT company_key FROM dim_company GROUP BY ALL HAVING count(company_key) > 1)
    UNION ALL
    SELECT 'dim_time', 'date_day', 'unique', count(*)
    FROM (SELECT date_day FROM dim_time GROUP BY ALL HAVING count(date_day) > 1)
    UNION ALL
    SELECT 'fct_daily_prices', 'symbol', 'accepted_values', count(*)
    FROM accepted_value_violations WHERE dataset = 'stocks'
    UNION ALL
    SELECT 'fct_econ_readings', 'series_id', 'accepted_values', count(*)
    FROM accepted_value_violations WHERE dataset = 'econ'
)
SELECT *, failures = 0 AS passed FROM counts
