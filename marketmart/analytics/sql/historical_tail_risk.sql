-- uses: priced_bars
WITH years AS (
    SELECT symbol, year(trade_date)::INT AS trade_year, count(*)::INT AS n_returns,
        list(simple_return ORDER BY simple_return)[:(n_returns + 19) // 20] AS worst
    FROM priced_bars
    WHERE bar_no > 1
    GROUP BY symbol, trade_year
)
SELECT symbol, trade_year, n_returns, -worst[-1] AS value_at_risk,
    -list_avg(worst) AS expected_shortfall
FROM years
WHERE n_returns >= 20
