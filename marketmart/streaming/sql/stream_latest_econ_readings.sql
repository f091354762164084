WITH latest AS (
    SELECT series_id, date,
        first(value ORDER BY loaded_at DESC, extract_date DESC NULLS LAST, value DESC) AS level
    FROM econ_indicators
    WHERE series_id IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT series_id, date AS observation_date, level AS observation_value,
    lead(date) OVER newest_first AS prev_date, lead(level) OVER newest_first AS prev_value,
    (level::DECIMAL(19, 4) - prev_value)::DECIMAL(19, 4) AS change_from_prev
FROM latest
WINDOW newest_first AS (PARTITION BY series_id ORDER BY date DESC)
QUALIFY row_number() OVER newest_first = 1
