-- uses: stg_econ_indicators
SELECT series_id, observation_date, observation_value
FROM stg_econ_indicators
WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND observation_value IS NOT NULL
