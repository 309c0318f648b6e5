SELECT DISTINCT ON (nights.ticker, night)
       nights.ticker, night, published, fetched_at AS version_at, held,
       held IS NULL OR coalesce(published > held, false) AS load_due
FROM (SELECT ticker, night, max(period) AS published FROM sightings GROUP BY ALL) AS nights
LEFT JOIN versions ON versions.ticker = nights.ticker AND fetched_at < night + INTERVAL 23 HOUR
ORDER BY version_no DESC
