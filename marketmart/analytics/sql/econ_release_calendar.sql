WITH arrivals AS (
    SELECT series_id, date, min(loaded_at)::DATE - date AS delay,
        date - lead(date) OVER newest_first AS spacing
    FROM econ_indicators
    WHERE series_id IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL
    GROUP BY series_id, date
    WINDOW newest_first AS (PARTITION BY series_id ORDER BY date DESC)
    QUALIFY row_number() OVER newest_first <= 5
),
habits AS (
    SELECT series_id, max(date) AS last_date, ceil(median(spacing))::INT AS spacing_days,
        min(delay)::INT AS delay_days, last_date + spacing_days + delay_days AS due,
        (SELECT max(loaded_at)::DATE FROM econ_indicators) AS today
    FROM arrivals
    GROUP BY series_id
)
SELECT * EXCLUDE (due, today),
    due + CASE isodow(due) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END AS next_release_due,
    if(today < next_release_due, 0, today - next_release_due)::INT AS days_overdue,
    days_overdue > spacing_days AND days_overdue > 7 AS is_stalled
FROM habits
