-- uses: peer_pairs, priced_bars
WITH RECURSIVE links AS MATERIALIZED (FROM peer_pairs WHERE correlation >= 0.6),
reached (symbol, other) AS (
    SELECT DISTINCT symbol, symbol FROM priced_bars
    UNION
    SELECT reached.symbol, peer FROM reached JOIN links ON links.symbol = other
)
SELECT symbol, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY symbol
