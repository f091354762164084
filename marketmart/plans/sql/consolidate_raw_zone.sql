-- uses: load_stock_prices, load_econ_indicators
WITH entries (dataset, entity_id, object_key, date, amount, place) AS (
    SELECT 'stocks', symbol, object_key, date, close_price::DECIMAL(18, 4), row_number() OVER (
        PARTITION BY symbol, date
        ORDER BY extract_date DESC NULLS LAST, open_price DESC, high_price DESC, low_price DESC,
            close_price DESC
    )
    FROM load_stock_prices
    UNION ALL SELECT 'econ', series_id, object_key, date, value, row_number() OVER (
        PARTITION BY series_id, date ORDER BY extract_date DESC NULLS LAST, value DESC
    )
    FROM load_econ_indicators
)
SELECT dataset, entity_id, count(DISTINCT object_key) AS n_source_files, count(*) AS n_source_rows,
    count(DISTINCT date) AS n_rows, min(date) AS first_date, max(date) AS last_date,
    sum(amount) FILTER (place = 1) AS total
FROM entries
GROUP BY ALL
