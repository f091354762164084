-- uses: readings
WITH months AS (
    SELECT series_id, date_trunc('month', observation_date) AS month,
        last(observation_value ORDER BY observation_date)::DECIMAL(19, 4) AS level
    FROM readings
    GROUP BY ALL
),
changes AS (
    SELECT a.series_id, a.month, a.level - b.level AS change
    FROM months AS a
    JOIN months AS b ON a.series_id = b.series_id AND a.month = b.month + INTERVAL 1 MONTH
)
SELECT own.series_id, date_diff('month', own.month, jobless.month)::INT AS lead_months,
    count(*)::INT AS n_pairs,
    CASE WHEN count(DISTINCT own.change) > 1 AND count(DISTINCT jobless.change) > 1
        THEN corr(own.change, jobless.change) END AS correlation
FROM changes AS own, changes AS jobless
WHERE jobless.series_id = 'JOBLESS_M' AND lead_months BETWEEN 0 AND 6
GROUP BY ALL
HAVING n_pairs >= 24
