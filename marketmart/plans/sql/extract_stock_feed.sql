-- uses: stream_land_responses
SELECT 'raw/stocks/' || extract_date || '/' || entity_id || '.json' AS object_key,
    extract_date, entity_id AS symbol, response_id, fetched_at, payload_md5
FROM stream_land_responses
WHERE dataset = 'stocks'
