-- uses: judged_replies
SELECT dataset, entity_id, extract_date, response_id, fetched_at, md5(payload) AS payload_md5,
    count(*) OVER same_key AS n_accepted
FROM judged_replies
SEMI JOIN tracked_entities USING (dataset, entity_id)
WHERE status = 'ok'
WINDOW same_key AS (PARTITION BY dataset, entity_id, extract_date)
QUALIFY row_number() OVER (same_key ORDER BY fetched_at DESC, response_id DESC) = 1
