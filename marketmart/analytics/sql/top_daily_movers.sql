-- uses: fct_daily_prices
SELECT trade_date, CASE WHEN daily_return_pct > 0 THEN 'gainer' ELSE 'loser' END AS side,
    row_number() OVER (
        PARTITION BY trade_date, side ORDER BY abs(daily_return_pct) DESC, symbol
    )::INT AS mover_rank,
    symbol, daily_return_pct
FROM fct_daily_prices
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    AND open_price > 0 AND close_price > 0 AND daily_return_pct <> 0
QUALIFY mover_rank <= 10
