WITH ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, date
        ORDER BY loaded_at, extract_date NULLS FIRST, open_price NULLS FIRST,
            high_price NULLS FIRST, low_price NULLS FIRST, close_price NULLS FIRST,
            volume NULLS FIRST
    ) AS position
    FROM stock_prices
),
islands AS (
    SELECT *, position - row_number() OVER (
        PARTITION BY symbol, date, open_price, high_price, low_price, close_price, volume
        ORDER BY position
    ) AS island
    FROM ordered
)
SELECT symbol, date,
    row_number() OVER (PARTITION BY symbol, date ORDER BY min(position))::INT AS version_no,
    open_price, high_price, low_price, close_price, volume,
    max(loaded_at) AS loaded_at, last(extract_date ORDER BY position) AS extract_date,
    min(loaded_at) AS first_loaded_at, count(*) AS n_copies
FROM islands
GROUP BY symbol, date, open_price, high_price, low_price, close_price, volume, island
