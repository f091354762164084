-- uses: raw_documents, price_entries, econ_entries
WITH contents AS (
    SELECT object_key, count(*) AS n_entries, bool_and(is_sound) AS is_sound
    FROM (FROM price_entries UNION ALL BY NAME FROM econ_entries)
    GROUP BY object_key
)
SELECT object_key, dataset, entity_id,
    CASE
        WHEN dataset IS NULL THEN 'skipped'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
        WHEN NOT is_sound THEN 'invalid_entry'
        WHEN n_entries IS NULL THEN 'empty'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN n_entries ELSE 0 END AS n_rows,
    strlen(body) AS n_bytes
FROM raw_objects
LEFT JOIN raw_documents USING (object_key)
LEFT JOIN contents USING (object_key)
