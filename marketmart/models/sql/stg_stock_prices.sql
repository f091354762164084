SELECT symbol, date AS trade_date, open_price, high_price, low_price, close_price, volume, loaded_at
FROM stock_prices
QUALIFY row_number() OVER (
    PARTITION BY symbol, date
    ORDER BY loaded_at DESC, extract_date DESC NULLS LAST, open_price DESC NULLS LAST,
        high_price DESC NULLS LAST, low_price DESC NULLS LAST, close_price DESC NULLS LAST,
        volume DESC NULLS LAST
) = 1
