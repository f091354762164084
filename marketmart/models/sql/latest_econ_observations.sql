-- uses: readings
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY observation_date DESC)::INT AS recency
FROM readings
QUALIFY recency <= 365
