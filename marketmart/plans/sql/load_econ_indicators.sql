-- uses: econ_entries
SELECT object_key, series_id, date, value, extract_date
FROM econ_entries
QUALIFY bool_and(is_sound) OVER (PARTITION BY object_key)
