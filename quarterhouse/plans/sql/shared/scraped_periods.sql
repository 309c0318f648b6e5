-- The newest period of each ticker in a fresh scrape.
SELECT ticker, max(period) AS published
FROM scrape_observations
LEFT JOIN month_labels ON month_label = lower(date_label)
GROUP BY ticker
