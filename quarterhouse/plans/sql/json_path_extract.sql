SELECT DISTINCT response_id, ticker, http_status,
       CASE WHEN json_valid(body) THEN body ->> '$.error' END AS text
FROM api_responses
WHERE text IS NOT NULL
