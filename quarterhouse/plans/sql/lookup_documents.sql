SELECT DISTINCT ON (ticker) ticker, fetched_at, response_id, body
FROM api_responses
SEMI JOIN tickers_needing_load USING (ticker)
WHERE http_status = 200
ORDER BY fetched_at DESC, response_id DESC
