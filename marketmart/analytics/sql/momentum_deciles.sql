-- uses: priced_bars
WITH months AS (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start,
        arg_max(close_price, trade_date) AS close
    FROM priced_bars
    GROUP BY ALL
),
ranked AS (
    SELECT m.month_start, m.close / m1.close - 1 AS earned,
        row_number() OVER (same_month ORDER BY round(
            (m2.close * 10000::HUGEINT)::HUGEINT * 1000000000
            // nullif(m13.close * 10000::HUGEINT, 0)::HUGEINT * 0.000000001, 8
        ), m.symbol)
            AS position,
        count(*) OVER same_month AS n
    FROM months AS m
    JOIN months AS m1 ON m1.symbol = m.symbol AND m1.month_start = m.month_start - INTERVAL 1 MONTH
    JOIN months AS m2 ON m2.symbol = m.symbol AND m2.month_start = m.month_start - INTERVAL 2 MONTH
    JOIN months AS m13
        ON m13.symbol = m.symbol AND m13.month_start = m.month_start - INTERVAL 13 MONTH
    WINDOW same_month AS (PARTITION BY m.month_start)
)
SELECT month_start, (10 * (position - 1) // n + 1)::INT AS decile, count(*) AS n_symbols,
    avg(earned) AS mean_return
FROM ranked
GROUP BY ALL
