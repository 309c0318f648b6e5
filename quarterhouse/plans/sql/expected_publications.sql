WITH lags AS (SELECT DISTINCT ON (ticker) * FROM publication_lag ORDER BY period DESC),
shown AS (
    SELECT ticker, published, max(period) FILTER (period < published) AS previous,
           max(night) AS last_scraped
    FROM sightings
    JOIN latest_published_period USING (ticker)
    WHERE published IS NOT NULL
    GROUP BY ALL
)
SELECT ticker, published,
       (published + coalesce(age(published, previous), INTERVAL 3 MONTH))::DATE AS next_period,
       last_day(next_period) + coalesce(lag_days, mean_lag) AS expected_on,
       coalesce(last_scraped > expected_on, false) AS overdue
FROM (SELECT *, (SELECT floor(avg(lag_days))::INTEGER FROM lags) AS mean_lag FROM shown)
LEFT JOIN lags USING (ticker)
