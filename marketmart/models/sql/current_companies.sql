-- uses: company_rows
SELECT * EXCLUDE (snapshot_at)
FROM company_rows
QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY symbol)
