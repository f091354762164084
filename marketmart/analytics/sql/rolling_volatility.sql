-- uses: priced_bars
SELECT symbol, trade_date,
    sqrt(252) * stddev_samp(ln(close_price / previous_close))
        OVER (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING) AS volatility
FROM priced_bars
QUALIFY bar_no > 20
