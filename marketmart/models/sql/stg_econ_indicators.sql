SELECT series_id, date AS observation_date, value AS observation_value, loaded_at
FROM econ_indicators
QUALIFY row_number() OVER (
    PARTITION BY series_id, date
    ORDER BY loaded_at DESC, extract_date DESC NULLS LAST, value DESC NULLS LAST
) = 1
