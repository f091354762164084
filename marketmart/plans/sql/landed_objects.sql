-- uses: stream_land_responses
SELECT DISTINCT 'raw/' || dataset || '/' || extract_date || '/' || entity_id || '.json'
    AS object_key, payload AS body, fetched_at AS modified_at
FROM feed_responses
SEMI JOIN stream_land_responses USING (response_id)
