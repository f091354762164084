-- uses: raw_documents
WITH texts AS (
    SELECT object_key, entity_id AS series_id, extract_date,
        entry.value ->> '$.date' AS day, entry.value ->> '$.value' AS numeral
    FROM raw_documents, json_each(document -> '$.observations') AS entry
    WHERE dataset = 'econ'
)
SELECT object_key, series_id, extract_date,
    try_cast(regexp_extract(day, '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
    try_cast(regexp_extract(numeral, '^-?\d+(\.\d+)?$') AS DECIMAL(18, 4)) AS value,
    date IS NOT NULL AND value IS NOT NULL AS is_sound
FROM texts
WHERE numeral IS DISTINCT FROM '.'
