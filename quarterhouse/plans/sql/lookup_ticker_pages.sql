WITH listed AS (
    SELECT line_no, ticker,
           replace('https://quotes.example/shares/' || ticker || '/history', ' ', '%20') AS url
    FROM ticker_list
    WHERE ticker <> ''
),
tried AS (
    SELECT url, count(*) AS attempts, count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures
    FROM ticker_pages
    GROUP BY url
),
picked AS (
    SELECT DISTINCT ON (url) url, fetch_id, fetched_at
    FROM ticker_pages
    WHERE http_status = 200
    ORDER BY fetched_at DESC, fetch_id DESC
)
SELECT line_no, ticker, url, coalesce(attempts, 0) AS attempts, coalesce(failures, 0) AS failures,
       fetch_id, fetched_at
FROM listed
LEFT JOIN tried USING (url)
LEFT JOIN picked USING (url)
