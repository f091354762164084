-- uses: readings
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY observation_date DESC) AS age
    FROM readings
),
negative AS (
    SELECT *, age - row_number() OVER (PARTITION BY series_id ORDER BY age) AS spell
    FROM numbered
    WHERE observation_value < 0
)
SELECT series_id, min(observation_date) AS start_date, max(observation_date) AS end_date,
    count(*)::INT AS n_readings, min(observation_value) AS trough_value,
    first(observation_date ORDER BY observation_value, observation_date) AS trough_date,
    min(age) = 1 AS ongoing
FROM negative
GROUP BY series_id, spell
