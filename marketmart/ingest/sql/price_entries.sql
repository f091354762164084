-- uses: raw_documents
WITH texts AS (
    SELECT object_key, entity_id AS symbol, extract_date, modified_at, entry.key AS day,
        entry.value ->> '$."1. open"' AS open_price,
        entry.value ->> '$."2. high"' AS high_price,
        entry.value ->> '$."3. low"' AS low_price,
        entry.value ->> '$."4. close"' AS close_price,
        entry.value ->> '$."5. volume"' AS shares
    FROM raw_documents, json_each(document -> '$."Time Series (Daily)"') AS entry
    WHERE dataset = 'stocks'
),
typed AS (
    SELECT object_key, symbol, extract_date, modified_at,
        try_cast(regexp_extract(day, '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
        try_cast(regexp_extract(COLUMNS('_price$'), '^-?\d+(\.\d+)?$') AS DECIMAL(12, 4)),
        try_cast(regexp_extract(shares, '^-?\d+$') AS BIGINT) AS volume
    FROM texts
)
SELECT *,
    list_count([open_price, high_price, low_price, close_price]) = 4
        AND date IS NOT NULL AND volume IS NOT NULL AS is_sound
FROM typed
