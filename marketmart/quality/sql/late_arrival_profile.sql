-- uses: raw_rows
WITH arrivals AS (
    SELECT dataset, (min(loaded_at)::DATE - date)::INT AS days_late
    FROM raw_rows
    WHERE entity_id IS NOT NULL AND date IS NOT NULL
    GROUP BY dataset, entity_id, date
)
SELECT DISTINCT *, count(*) OVER (PARTITION BY dataset, days_late) AS n_keys,
    cume_dist() OVER (PARTITION BY dataset ORDER BY days_late) AS share_arrived
FROM arrivals
