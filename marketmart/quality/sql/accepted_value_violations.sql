-- uses: raw_rows
SELECT dataset, entity_id, count(DISTINCT [date]) AS fact_rows, count(*) AS raw_rows,
    min(loaded_at) AS first_loaded_at
FROM raw_rows
ANTI JOIN tracked_entities USING (dataset, entity_id)
WHERE entity_id IS NOT NULL
GROUP BY ALL
