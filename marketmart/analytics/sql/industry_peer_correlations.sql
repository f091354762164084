-- uses: peer_pairs
SELECT symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 12) DESC, peer)::INT
        AS peer_rank,
    peer, industry, n_days, correlation
FROM peer_pairs
QUALIFY peer_rank <= 5
