-- uses: snapshot_companies
SELECT year(later.valid_from)::INT AS move_year, earlier.market_cap_tier AS from_tier,
    later.market_cap_tier AS to_tier, count(*) AS n_moves,
    count(DISTINCT later.symbol) AS n_symbols
FROM snapshot_companies AS earlier
JOIN snapshot_companies AS later
    ON earlier.symbol = later.symbol AND earlier.valid_to = later.valid_from
WHERE from_tier IS DISTINCT FROM to_tier
GROUP BY ALL
