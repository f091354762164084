-- uses: prices_with_company_asof
WITH loads AS (
    SELECT *, loaded_at::DATE AS day FROM econ_indicators
    WHERE series_id IN ('OUTPUT_Q', 'JOBLESS_M', 'PRICES_M', 'POLICY_M', 'HOMES_M')
        AND date IS NOT NULL AND value IS NOT NULL
),
releases AS (
    SELECT DISTINCT series_id, day AS release_date FROM loads AS new
    WHERE date > (SELECT max(date) FROM loads WHERE series_id = new.series_id AND day < new.day)
),
known AS (
    SELECT series_id, release_date, back, value
    FROM releases JOIN loads USING (series_id), (VALUES (0), (1)) AS days (back)
    WHERE greatest(date, day) <= release_date - back
    QUALIFY row_number() OVER (
        PARTITION BY series_id, release_date, back
        ORDER BY date DESC, loaded_at DESC, extract_date DESC NULLS LAST, value DESC
    ) = 1
),
changes AS (
    SELECT series_id, release_date,
        max(value::DECIMAL(19, 4)) FILTER (back = 0) - max(value) FILTER (back = 1) AS change
    FROM known
    GROUP BY ALL
),
priced AS (SELECT * FROM prices_with_company_asof WHERE close_price > 0),
windows AS (
    SELECT trade_date AS first_day, lead(trade_date, 5) OVER by_day AS last_day,
        lead(close_price, 5) OVER by_day / close_price AS market
    FROM priced
    WHERE symbol = 'MKT_ALL'
    WINDOW by_day AS (ORDER BY trade_date)
)
SELECT series_id, release_date, a.sector, change::DECIMAL(19, 4) AS reading_change,
    count(*) AS n_symbols, median(b.close_price / a.close_price - market) AS median_excess_return
FROM releases
LEFT JOIN changes USING (series_id, release_date)
ASOF JOIN windows ON release_date > first_day
JOIN priced AS a ON a.trade_date = first_day
JOIN priced AS b ON b.trade_date = last_day AND b.symbol = a.symbol
WHERE a.symbol <> 'MKT_ALL' AND a.sector IS NOT NULL
GROUP BY ALL
