WITH ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY series_id, date
        ORDER BY loaded_at, extract_date NULLS FIRST, value NULLS FIRST
    ) AS position
    FROM econ_indicators
),
islands AS (
    SELECT *,
        position - row_number() OVER (PARTITION BY series_id, date, value ORDER BY position)
            AS island
    FROM ordered
)
SELECT series_id, date,
    row_number() OVER (PARTITION BY series_id, date ORDER BY min(position))::INT AS version_no,
    value, max(loaded_at) AS loaded_at, last(extract_date ORDER BY position) AS extract_date,
    min(loaded_at) AS first_loaded_at, count(*) AS n_copies
FROM islands
GROUP BY series_id, date, value, island
