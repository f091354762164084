-- uses: bars
WITH judged AS (
    SELECT symbol, trade_date, unnest([
        CASE WHEN open_price + high_price + low_price + close_price + volume IS NULL
            THEN 'missing_value' END,
        CASE WHEN open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
            THEN 'non_positive_price' END,
        CASE WHEN high_price < low_price THEN 'high_below_low' END,
        CASE WHEN open_price > high_price OR close_price > high_price
            OR open_price < low_price OR close_price < low_price THEN 'outside_range' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN isodow(trade_date) > 5 THEN 'weekend' END
    ]) AS rule_name
    FROM bars
)
SELECT * FROM judged WHERE rule_name IS NOT NULL
