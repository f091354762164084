-- uses: priced_bars, company_rows
SELECT b.*, sector, industry
FROM priced_bars AS b
ASOF LEFT JOIN company_rows AS c
    ON b.symbol = c.symbol AND trade_date + INTERVAL 1 DAY > snapshot_at
