-- uses: readings
SELECT r.*, base.observation_date AS base_date, base.observation_value AS base_value,
    round(
        (100 * (r.observation_value::DECIMAL(19, 4) - base_value) * 10000::HUGEINT)::HUGEINT
        * 100000
        // nullif(base_value * 10000::HUGEINT, 0)::HUGEINT * 0.00001, 4
    )::DECIMAL(28, 4) AS yoy_pct
FROM readings AS r
LEFT JOIN readings AS base
    ON base.series_id = r.series_id
    AND (r.observation_date - INTERVAL 1 YEAR)::DATE - base.observation_date BETWEEN 0 AND 6
QUALIFY row_number() OVER (PARTITION BY r.series_id, r.observation_date ORDER BY base_date DESC) = 1
