-- uses: first_econ_build, stg_econ_indicators
SELECT * FROM (
    SELECT series_id, observation_date, observation_value, NULL AS loaded_at FROM first_econ_build
    UNION ALL
    SELECT s.*
    FROM stg_econ_indicators AS s
    LEFT JOIN (SELECT series_id, max(observation_date) AS mark FROM first_econ_build GROUP BY ALL)
        USING (series_id)
    WHERE mark IS NULL OR observation_date > mark
)
WHERE series_id IS NOT NULL AND observation_date IS NOT NULL
