WITH loads AS (
    SELECT *
    FROM econ_indicators
    WHERE series_id IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series_id, date, loaded_at ORDER BY extract_date DESC NULLS LAST, value DESC
    ) = 1
),
openings AS (
    SELECT *
    FROM loads
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY series_id, date ORDER BY loaded_at)
)
SELECT series_id, date AS observation_date, row_number() OVER in_order::INT AS vintage_no,
    value AS observation_value, loaded_at AS known_from, lead(loaded_at) OVER in_order AS known_to,
    (value::DECIMAL(19, 4) - lag(value) OVER in_order)::DECIMAL(19, 4) AS revision
FROM openings
WINDOW in_order AS (PARTITION BY series_id, date ORDER BY loaded_at)
