-- uses: accepted_value_violations
SELECT v.dataset, v.entity_id, t.entity_id AS tracked_id, fact_rows
FROM accepted_value_violations AS v
JOIN tracked_entities AS t ON t.dataset = v.dataset
    AND lower(regexp_extract(t.entity_id, '(?s)[^\pZ\p{Cc}\p{Cf}](.*[^\pZ\p{Cc}\p{Cf}])?'))
        = lower(regexp_extract(v.entity_id, '(?s)[^\pZ\p{Cc}\p{Cf}](.*[^\pZ\p{Cc}\p{Cf}])?'))
