WITH store AS (
    SELECT DISTINCT ON (ticker) * FROM versions WHERE source = 'response' ORDER BY version_no DESC
)
SELECT scraped.ticker, response_id, count(*) FILTER (frequency = 'annuals') AS annual_rows,
       count(*) FILTER (frequency = 'quarterly') AS quarterly_rows, held,
       held IS NULL OR coalesce(published > held, false) AS still_listed
FROM scraped_periods AS scraped
LEFT JOIN store USING (ticker)
LEFT JOIN period_rows USING (doc)
GROUP BY ALL
