-- uses: load_company_seed, current_companies
WITH source AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS n_rows
    FROM (SELECT DISTINCT * FROM load_company_seed WHERE symbol IS NOT NULL)
),
compared AS (
    SELECT symbol,
        concat_ws(
            ',',
            CASE WHEN s.company_name IS DISTINCT FROM c.company_name THEN 'company_name' END,
            CASE WHEN s.sector IS DISTINCT FROM c.sector THEN 'sector' END,
            CASE WHEN s.industry IS DISTINCT FROM c.industry THEN 'industry' END,
            CASE WHEN s.market_cap_tier IS DISTINCT FROM c.market_cap_tier
                THEN 'market_cap_tier' END
        ) AS differing,
        CASE
            WHEN n_rows > 1 THEN 'conflict'
            WHEN s.symbol IS NULL THEN 'absent'
            WHEN c.symbol IS NULL THEN 'new'
            WHEN differing <> '' THEN 'changed'
            ELSE 'unchanged'
        END AS change_type
    FROM source AS s
    FULL JOIN current_companies AS c USING (symbol)
)
SELECT DISTINCT symbol, change_type,
    CASE WHEN change_type = 'changed' THEN differing END AS changed_columns
FROM compared
