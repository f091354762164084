-- uses: judged_replies
WITH paused AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (
        PARTITION BY dataset, entity_id ORDER BY fetched_at
    ) AS pause
    FROM judged_replies
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE) OVER (
        PARTITION BY dataset, entity_id ORDER BY fetched_at
    ) AS session_no
    FROM paused
)
SELECT dataset, entity_id, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
    count(*) AS n_replies, count(*) FILTER (status <> 'ok') AS n_rejected,
    min(fetched_at) FILTER (status = 'ok') AS first_accepted_at
FROM numbered
GROUP BY dataset, entity_id, session_no
