-- uses: bars, snapshot_companies
SELECT b.symbol, trade_date, close_price, valid_from, company_name, sector, industry,
    market_cap_tier
FROM bars AS b
ASOF LEFT JOIN snapshot_companies AS c
    ON b.symbol = c.symbol AND trade_date + INTERVAL 1 DAY > valid_from
