-- uses: landed_objects AS raw_objects, raw_documents, load_stock_prices, load_econ_indicators
WITH loaded AS (
    SELECT 'stocks' AS dataset, symbol AS entity_id, date, extract_date FROM load_stock_prices
    UNION ALL
    SELECT 'econ', series_id, date, extract_date FROM load_econ_indicators
),
runs AS (
    SELECT run_date, unnest(['stocks', 'econ']) AS dataset
    FROM (SELECT DISTINCT extract_date AS run_date FROM feed_responses)
),
states AS (
    SELECT r.*, count(date) AS raw_rows, max(date) AS mark,
        lag(max(date)) OVER (PARTITION BY r.dataset ORDER BY run_date) AS mark_before
    FROM runs AS r
    LEFT JOIN loaded AS l ON l.dataset = r.dataset AND extract_date <= run_date
    GROUP BY run_date, r.dataset
),
added AS (
    SELECT DISTINCT l.*
    FROM loaded AS l
    JOIN states AS s ON s.dataset = l.dataset AND run_date = extract_date
    WHERE mark_before IS NULL OR date > mark_before
)
SELECT run_date, dataset,
    (SELECT count(*) FROM raw_documents WHERE dataset = s.dataset AND extract_date <= run_date)
        AS n_objects,
    raw_rows,
    (SELECT count(*) FROM added WHERE dataset = s.dataset AND extract_date <= run_date)
        AS fact_rows,
    mark AS high_water_mark
FROM states AS s
