-- uses: load_company_seed
SELECT *, TIMESTAMP '2026-07-07 18:00:00' AS snapshot_at FROM load_company_seed
