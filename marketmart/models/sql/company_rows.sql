SELECT *
FROM (SELECT DISTINCT * FROM company_lists WHERE symbol IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY symbol, snapshot_at) = 1
