-- uses: load_stock_prices, bars
WITH landed AS (
    SELECT symbol, date AS trade_date,
        [open_price, high_price, low_price, close_price, volume] AS landed_values
    FROM load_stock_prices
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date ORDER BY extract_date DESC NULLS LAST, landed_values DESC
    ) = 1
),
compared AS (
    SELECT symbol, trade_date, bars.symbol IS NOT NULL AS is_loaded,
        landed_values IS NOT DISTINCT FROM [open_price, high_price, low_price, close_price, volume]
            AS is_same
    FROM landed
    LEFT JOIN bars USING (symbol, trade_date)
)
SELECT symbol, count(*) AS n_landed, count(*) FILTER (is_same) AS n_matching,
    count(*) FILTER (is_loaded AND NOT is_same) AS n_differing,
    count(*) FILTER (NOT is_loaded) AS n_unloaded,
    min(trade_date) FILTER (NOT is_same) AS first_problem_date
FROM compared
GROUP BY symbol
