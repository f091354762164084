SELECT object_key, modified_at,
    split_part(object_key, '/', 2) AS dataset,
    replace(split_part(object_key, '/', -1), '.json', '') AS entity_id,
    try_cast(regexp_extract(split_part(object_key, '/', 3), '^\d{4}-\d\d-\d\d$') AS DATE)
        AS extract_date,
    CASE WHEN json_valid(body) THEN body::JSON END AS document
FROM raw_objects
WHERE (object_key LIKE 'raw/stocks/%' OR object_key LIKE 'raw/econ/%') AND object_key LIKE '%.json'
