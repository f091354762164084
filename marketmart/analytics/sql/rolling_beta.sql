-- uses: priced_bars
WITH paired AS (
    SELECT b.symbol, trade_date, row_number() OVER by_symbol AS position,
        b.close_price / lag(b.close_price) OVER by_symbol - 1 AS own,
        m.close_price / lag(m.close_price) OVER by_symbol - 1 AS market
    FROM priced_bars AS b
    JOIN (FROM priced_bars WHERE symbol = 'MKT_ALL') AS m USING (trade_date)
    WINDOW by_symbol AS (PARTITION BY b.symbol ORDER BY trade_date)
)
SELECT symbol, trade_date,
    covar_pop(own, market) OVER last_60 / nullif(var_pop(market) OVER last_60, 0) AS beta
FROM paired
WINDOW last_60 AS (PARTITION BY symbol ORDER BY trade_date ROWS 59 PRECEDING)
QUALIFY position > 60
