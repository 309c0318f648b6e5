SELECT date_trunc('month', fetched_at)::DATE AS call_month, count(*) AS calls,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_calls,
       count(DISTINCT ticker) AS tickers, 2000 - count(*) AS calls_left,
       list(fetched_at ORDER BY fetched_at)[2000] AS exhausted_at
FROM (SELECT DISTINCT * EXCLUDE (body) FROM api_responses)
GROUP BY call_month
