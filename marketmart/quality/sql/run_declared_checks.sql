-- uses: fct_daily_prices, fct_econ_readings, dim_company
WITH declared (check_id, model_name, check_name) AS (
    VALUES ('price_grain', 'fct_daily_prices', 'unique'),
        ('volume_present', 'fct_daily_prices', 'not_null'),
        ('company_known', 'fct_daily_prices', 'accepted_values'),
        ('reading_grain', 'fct_econ_readings', 'unique'),
        ('change_present', 'fct_econ_readings', 'not_null'),
        ('sector_present', 'dim_company', 'not_null'),
        ('name_unique', 'dim_company', 'unique'),
        ('tier_known', 'dim_company', 'accepted_values')
),
judged (check_id, value, fails) AS (
    SELECT 'price_grain', symbol || trade_date,
        count(symbol || trade_date) OVER (PARTITION BY symbol, trade_date) > 1
    FROM fct_daily_prices
    UNION ALL SELECT 'volume_present', NULL, volume IS NULL FROM fct_daily_prices
    UNION ALL SELECT 'company_known', symbol,
        symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM dim_company)
    FROM fct_daily_prices
    UNION ALL SELECT 'reading_grain', series_id || observation_date,
        count(series_id || observation_date) OVER (PARTITION BY series_id, observation_date) > 1
    FROM fct_econ_readings
    UNION ALL SELECT 'change_present', NULL, pct_change_from_prev IS NULL FROM fct_econ_readings
    UNION ALL SELECT 'sector_present', NULL, sector IS NULL FROM dim_company
    UNION ALL SELECT 'name_unique', company_name,
        count(company_name) OVER (PARTITION BY company_name) > 1
    FROM dim_company
    UNION ALL SELECT 'tier_known', market_cap_tier,
        (market_cap_tier NOT IN ('Micro', 'Small', 'Mid', 'Large')) IS TRUE
    FROM dim_company
)
SELECT check_id, model_name, check_name, count(fails) AS n_rows,
    count(*) FILTER (fails) AS failing_rows,
    if(check_name = 'not_null', failing_rows, count(DISTINCT value) FILTER (fails)) AS failures,
    failures = 0 AS passed
FROM declared
LEFT JOIN judged USING (check_id)
GROUP BY check_id, model_name, check_name
