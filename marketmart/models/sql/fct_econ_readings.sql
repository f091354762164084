-- uses: stg_econ_indicators
SELECT * EXCLUDE (loaded_at),
    lag(observation_value) OVER (PARTITION BY series_id ORDER BY observation_date NULLS LAST)
        AS prev_value,
    (observation_value::DECIMAL(19, 4) - prev_value)::DECIMAL(19, 4) AS change_from_prev,
    round(
        (100 * change_from_prev * 10000::HUGEINT)::HUGEINT * 100000
        // nullif(prev_value * 10000::HUGEINT, 0)::HUGEINT * 0.00001, 4
    )::DECIMAL(28, 4) AS pct_change_from_prev
FROM stg_econ_indicators
