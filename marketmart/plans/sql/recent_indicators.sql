-- uses: earlier_indicators
SELECT *
FROM econ_indicators
WHERE date >= (SELECT max(date) - 7 FROM earlier_indicators)
    OR (SELECT max(date) FROM earlier_indicators) IS NULL
