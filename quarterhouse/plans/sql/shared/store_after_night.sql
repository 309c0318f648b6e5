-- The document that each ticker has after a night's fetch.
WITH listed AS MATERIALIZED (
    SELECT ticker
    FROM scraped_periods
    LEFT JOIN latest_held_period USING (ticker)
    WHERE held IS NULL OR published > held
)
SELECT DISTINCT ON (ticker) doc
FROM versions
WHERE source = 'stored' OR ticker IN (FROM listed)
ORDER BY version_no DESC
