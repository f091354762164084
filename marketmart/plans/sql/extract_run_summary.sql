-- uses: judged_replies
WITH runs AS (
    SELECT dataset, extract_date,
        count(DISTINCT entity_id) FILTER (label IS NOT NULL AND status = 'ok') AS n_succeeded,
        count(DISTINCT entity_id) FILTER (label IS NOT NULL) AS n_answered,
        count(*) AS n_replies,
        count(*) FILTER (label IS NULL) AS n_untracked_replies
    FROM judged_replies
    LEFT JOIN tracked_entities USING (dataset, entity_id)
    GROUP BY ALL
),
universe AS (SELECT dataset, count(*) AS size FROM tracked_entities GROUP BY dataset)
SELECT dataset, extract_date, coalesce(size, 0) AS n_tracked, n_succeeded,
    n_answered - n_succeeded AS n_failed, n_tracked - n_answered AS n_unanswered,
    n_replies, n_untracked_replies, n_succeeded = n_tracked AS run_ok
FROM runs
LEFT JOIN universe USING (dataset)
