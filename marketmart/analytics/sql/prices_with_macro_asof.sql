-- uses: bars
WITH known AS (
    SELECT trade_date, series_id, value
    FROM (SELECT DISTINCT trade_date FROM bars), econ_indicators
    WHERE series_id IN ('SPREAD_D', 'OUTPUT_Q', 'JOBLESS_M', 'PRICES_M', 'POLICY_M', 'HOMES_M')
        AND value IS NOT NULL AND date <= trade_date AND loaded_at::DATE <= trade_date
    QUALIFY row_number() OVER (
        PARTITION BY trade_date, series_id
        ORDER BY date DESC, loaded_at DESC, extract_date DESC NULLS LAST, value DESC
    ) = 1
)
SELECT symbol, trade_date, close_price,
    max(value) FILTER (series_id = 'SPREAD_D') AS spread_d,
    max(value) FILTER (series_id = 'OUTPUT_Q') AS output_q,
    max(value) FILTER (series_id = 'JOBLESS_M') AS jobless_m,
    max(value) FILTER (series_id = 'PRICES_M') AS prices_m,
    max(value) FILTER (series_id = 'POLICY_M') AS policy_m,
    max(value) FILTER (series_id = 'HOMES_M') AS homes_m
FROM bars
LEFT JOIN known USING (trade_date)
GROUP BY ALL
