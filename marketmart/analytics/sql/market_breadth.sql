-- uses: priced_bars
WITH summed AS (
    SELECT *, sum(close_price) OVER (PARTITION BY symbol ORDER BY bar_no ROWS 19 PRECEDING) AS total
    FROM priced_bars
)
SELECT trade_date, count(*) AS n_symbols,
    count(*) FILTER (close_price > previous_close) AS n_advancing,
    count(*) FILTER (close_price < previous_close) AS n_declining,
    count(*) FILTER (close_price = previous_close) AS n_unchanged,
    count(*) FILTER (bar_no >= 20 AND 20 * close_price > total) AS n_above_average,
    sum(n_advancing - n_declining) OVER (ORDER BY trade_date)::BIGINT AS advance_decline_line
FROM summed
GROUP BY trade_date
