-- uses: company_rows
WITH openings AS (
    SELECT *
    FROM company_rows
    QUALIFY [company_name, sector, industry, market_cap_tier] IS DISTINCT FROM
        lag([company_name, sector, industry, market_cap_tier])
        OVER (PARTITION BY symbol ORDER BY snapshot_at)
)
SELECT * EXCLUDE (snapshot_at), snapshot_at AS valid_from,
    lead(snapshot_at) OVER (PARTITION BY symbol ORDER BY snapshot_at) AS valid_to
FROM openings
