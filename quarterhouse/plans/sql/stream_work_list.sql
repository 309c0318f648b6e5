SELECT ticker, max(period) AS published, held,
       min(load_date) FILTER (held IS NULL OR period > held) AS due_since
FROM sightings
LEFT JOIN latest_held_period USING (ticker)
GROUP BY ticker, held
HAVING due_since IS NOT NULL
