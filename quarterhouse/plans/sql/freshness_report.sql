SELECT ticker, published, held, date_diff('month', held, published)::INTEGER AS months_behind,
       CASE WHEN observed_rows IS NULL THEN 'unobserved'
            WHEN held IS NULL THEN 'missing'
            WHEN published IS NULL THEN 'undated'
            WHEN published > held THEN 'stale'
            WHEN published = held THEN 'current'
            ELSE 'ahead' END AS state
FROM (SELECT ticker FROM sightings UNION SELECT ticker FROM stored_documents)
LEFT JOIN latest_published_period USING (ticker)
LEFT JOIN latest_held_period USING (ticker)
