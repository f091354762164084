-- uses: judged_replies
SELECT 'raw/' || dataset || '/' || response_id || '/' || entity_id || '.json' AS object_key,
    payload AS body, fetched_at AS modified_at
FROM judged_replies
WHERE status = 'ok'
