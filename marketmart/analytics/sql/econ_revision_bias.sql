WITH revisions AS (
    SELECT series_id,
        last(value ORDER BY loaded_at, extract_date NULLS FIRST, value)::DECIMAL(19, 4)
        - first(value ORDER BY loaded_at, extract_date NULLS FIRST, value) AS revision
    FROM econ_indicators
    WHERE series_id IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL
    GROUP BY series_id, date
)
SELECT series_id, count(*) AS n_observations, count(*) FILTER (revision > 0) AS n_revised_up,
    count(*) FILTER (revision < 0) AS n_revised_down,
    round(
        (sum(revision) * 10000::HUGEINT)::HUGEINT * 1000000000
        // nullif(count(*) * 10000::HUGEINT, 0)::HUGEINT * 0.000000001, 8
    )::DECIMAL(23, 8) AS mean_revision,
    round(
        (sum(abs(revision)) * 10000::HUGEINT)::HUGEINT * 1000000000
        // nullif(count(*) * 10000::HUGEINT, 0)::HUGEINT * 0.000000001, 8
    )::DECIMAL(23, 8) AS mean_absolute_revision
FROM revisions
GROUP BY series_id
