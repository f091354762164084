-- uses: judged_replies
WITH runs AS (
    SELECT dataset, extract_date,
        row_number() OVER (PARTITION BY dataset ORDER BY extract_date DESC) AS age
    FROM feed_responses
    GROUP BY dataset, extract_date
),
missed AS (
    SELECT *, age - row_number() OVER (PARTITION BY dataset, entity_id ORDER BY age) AS streak
    FROM tracked_entities
    JOIN runs USING (dataset)
    ANTI JOIN (FROM judged_replies WHERE status = 'ok') USING (dataset, entity_id, extract_date)
)
SELECT dataset, entity_id, min(extract_date) AS first_run, max(extract_date) AS last_run,
    count(*)::INT AS n_runs, min(age) = 1 AS ongoing
FROM missed
GROUP BY dataset, entity_id, streak
