-- uses: priced_bars
SELECT symbol, trade_date, close_price,
    median(close_price::DECIMAL(13, 5)) OVER nearby AS median_close,
    count(*) OVER nearby::INT AS n_neighbourhood
FROM priced_bars
WINDOW nearby AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY close_price > 2 * median_close OR 2 * close_price < median_close
