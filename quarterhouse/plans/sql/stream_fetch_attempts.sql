WITH pauses AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at) AS pause
    FROM ticker_pages
),
visits AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 300 SECOND)
                  OVER (PARTITION BY url ORDER BY fetched_at) AS visit
    FROM pauses
)
SELECT url, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS attempts,
       count(*) FILTER (http_status = 200) > 0 AS succeeded,
       attempts >= 10 AND NOT succeeded AS gave_up
FROM visits
GROUP BY url, visit
