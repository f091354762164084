-- uses: judged_replies
SELECT response_id, dataset, entity_id, status, error_text FROM judged_replies
