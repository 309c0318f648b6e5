SELECT ticker, max(night) FILTER (period IS NOT NULL) AS last_night,
       ((SELECT (max(load_date) - INTERVAL 23 HOUR)::DATE FROM observations) - last_night)::INTEGER
           AS nights_since
FROM (SELECT DISTINCT ticker FROM ticker_list WHERE ticker <> '')
LEFT JOIN sightings USING (ticker)
GROUP BY ticker
HAVING coalesce(nights_since >= 30, true)
