-- uses: priced_bars
WITH falls AS (
    SELECT symbol, trade_date AS trough,
        max(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak,
        round(
            (100 * (peak - close_price) * 10000::HUGEINT)::HUGEINT * 100000
            // nullif(peak * 10000::HUGEINT, 0)::HUGEINT * 0.00001, 4
        )::DECIMAL(7, 4) AS fall
    FROM priced_bars
),
worst AS (
    FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, trough) = 1
)
SELECT symbol, fall AS max_drawdown_pct,
    min(trade_date) FILTER (fall > 0 AND close_price = peak) AS peak_date,
    min(trough) FILTER (fall > 0) AS trough_date,
    min(trade_date) FILTER (fall > 0 AND trade_date > trough AND close_price >= peak)
        AS recovery_date
FROM worst
JOIN priced_bars USING (symbol)
GROUP BY ALL
