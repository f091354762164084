WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM feed_responses
),
judged AS (
    SELECT *,
        CASE
            WHEN http_status IS NULL OR http_status BETWEEN 400 AND 599 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
            WHEN dataset = 'stocks' AND 'Error Message' IN json_keys(document) THEN 'api_error'
            WHEN dataset = 'econ' AND 'error_code' IN json_keys(document) THEN 'api_error'
            WHEN dataset = 'stocks' AND 'Note' IN json_keys(document) THEN 'rate_limited'
            ELSE 'ok'
        END AS status,
        CASE
            WHEN status = 'rate_limited' THEN document -> '$.Note'
            WHEN status = 'api_error' AND dataset = 'stocks' THEN document -> '$."Error Message"'
            WHEN status = 'api_error' THEN document -> '$.error_message'
        END AS message
    FROM parsed
)
SELECT * EXCLUDE (document, message),
    CASE WHEN json_type(message) = 'VARCHAR' THEN message ->> '$' END AS error_text
FROM judged
