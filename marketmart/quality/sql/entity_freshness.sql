-- uses: raw_rows
SELECT dataset, entity_id, last_date, last_loaded_at, high_water_mark,
    (high_water_mark - last_date)::INT AS days_behind
FROM tracked_entities
LEFT JOIN (
    SELECT dataset, entity_id, max(date) AS last_date, max(loaded_at) AS last_loaded_at
    FROM raw_rows GROUP BY ALL
) USING (dataset, entity_id)
LEFT JOIN (SELECT dataset, max(date) AS high_water_mark FROM raw_rows GROUP BY ALL) USING (dataset)
