-- uses: classified_bars
SELECT (3 - bit_count(grouping(quarter_start, sector, industry)))::INT AS group_level,
    quarter_start, sector, industry, count(*) AS n_bars, count(DISTINCT symbol) AS n_symbols,
    sum(close_price * CASE WHEN volume > 0 THEN volume ELSE 0 END) AS traded_value
FROM (SELECT *, date_trunc('quarter', trade_date)::DATE AS quarter_start FROM classified_bars)
GROUP BY ROLLUP (quarter_start, sector, industry)
HAVING n_bars > 0
