WITH winners AS (
    SELECT DISTINCT ON (ticker) *
    FROM versions
    WHERE held IS NOT NULL OR source = 'stored'
    ORDER BY held IS NULL, version_no DESC
)
SELECT ticker, coalesce(source, 'none') AS origin, response_id, held, refused
FROM (
    SELECT ticker, count(*) FILTER (source = 'response' AND held IS NULL) AS refused
    FROM versions
    GROUP BY ticker
)
LEFT JOIN winners USING (ticker)
