-- uses: prices_with_company_asof, company_rows
SELECT symbol, listed_on, count(*) AS n_bars, min(trade_date) AS first_date,
    max(trade_date) AS last_date
FROM prices_with_company_asof
LEFT JOIN (SELECT symbol, min(snapshot_at)::DATE AS listed_on FROM company_rows GROUP BY symbol)
    USING (symbol)
WHERE valid_from IS NULL
GROUP BY symbol, listed_on
