-- uses: judged_replies
SELECT dataset, time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, count(*) AS n_replies,
    count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'http_error') AS n_http_error,
    count(*) FILTER (status = 'invalid_json') AS n_invalid_json,
    count(*) FILTER (status = 'api_error') AS n_api_error,
    count(*) FILTER (status = 'rate_limited') AS n_rate_limited
FROM judged_replies
GROUP BY ALL
