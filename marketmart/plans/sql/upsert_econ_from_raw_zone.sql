-- uses: merged_econ_build, readings
SELECT merged.*,
    CASE
        WHEN target.series_id IS NULL THEN 'inserted'
        WHEN merged.observation_value <> target.observation_value THEN 'revised'
        ELSE 'kept'
    END AS merge_action
FROM merged_econ_build AS merged
LEFT JOIN readings AS target USING (series_id, observation_date)
