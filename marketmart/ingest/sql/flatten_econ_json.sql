-- uses: replies_as_objects AS raw_objects, load_econ_indicators
SELECT split_part(object_key, '/', 3)::BIGINT AS response_id, * EXCLUDE (object_key, extract_date)
FROM load_econ_indicators
