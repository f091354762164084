-- uses: bars
SELECT symbol, grain, date_trunc(grain, trade_date)::DATE AS period_start,
    first(open_price ORDER BY trade_date) FILTER (open_price IS NOT NULL) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    last(close_price ORDER BY trade_date) FILTER (close_price IS NOT NULL) AS close_price,
    sum(volume)::DECIMAL(38, 0) AS volume, count(*)::INT AS n_bars
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM bars)
GROUP BY symbol, grain, period_start
