-- uses: raw_rows
SELECT dataset, entity_id, date AS record_date, count(*) AS n_rows,
    count(DISTINCT content) AS n_variants
FROM raw_rows
WHERE entity_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
