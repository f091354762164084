-- uses: readings
WITH grid AS (
    SELECT series_id, unnest(generate_series(
        date_trunc('month', min(observation_date)), max(observation_date), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM readings
    GROUP BY series_id
),
months AS (
    SELECT g.*, count(observation_value)::INT AS n_readings,
        round(
            (sum(observation_value) * 10000::HUGEINT)::HUGEINT * 1000000000
            // nullif(n_readings * 10000::HUGEINT, 0)::HUGEINT * 0.000000001, 8
        )::DECIMAL(22, 8) AS mean_value
    FROM grid AS g
    LEFT JOIN readings AS r
        ON r.series_id = g.series_id AND date_trunc('month', observation_date) = month_start
    GROUP BY g.series_id, month_start
)
SELECT m.*, observation_value AS end_value, observation_date AS end_value_date
FROM months AS m
ASOF JOIN readings AS r ON r.series_id = m.series_id AND last_day(month_start) >= observation_date
