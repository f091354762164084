-- uses: load_stock_prices
SELECT symbol, date AS trade_date, open_price, high_price, low_price, close_price, volume,
    object_key
FROM load_stock_prices
JOIN raw_objects USING (object_key)
QUALIFY row_number() OVER (
    PARTITION BY symbol, date
    ORDER BY extract_date DESC NULLS LAST, modified_at DESC, object_key DESC
) = 1
