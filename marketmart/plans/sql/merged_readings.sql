-- uses: readings, load_econ_indicators
WITH delta AS (
    SELECT series_id, date AS observation_date, value AS observation_value
    FROM load_econ_indicators
    QUALIFY row_number() OVER (
        PARTITION BY series_id, date ORDER BY extract_date DESC NULLS LAST, value DESC
    ) = 1
)
SELECT *, NULL AS loaded_at
FROM (FROM delta UNION ALL FROM readings ANTI JOIN delta USING (series_id, observation_date))
