-- uses: raw_rows
WITH loads AS (
    SELECT *, loaded_at::DATE AS load_date,
        min(loaded_at::DATE) OVER (PARTITION BY dataset, entity_id, date) AS first_load_date
    FROM raw_rows
)
SELECT dataset, load_date, count(*) AS n_rows, count(DISTINCT (entity_id, date)) AS n_keys,
    count(DISTINCT (entity_id, date)) FILTER (load_date = first_load_date) AS n_new_keys
FROM loads
GROUP BY ALL
