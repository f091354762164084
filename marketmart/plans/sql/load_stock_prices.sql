-- uses: price_entries
SELECT object_key, symbol, date, open_price, high_price, low_price, close_price, volume,
    extract_date
FROM price_entries
QUALIFY bool_and(is_sound) OVER (PARTITION BY object_key)
