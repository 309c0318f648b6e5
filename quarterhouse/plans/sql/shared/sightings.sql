-- The observations that have a ticker, with their period and night.
SELECT observations.*, period, (load_date - INTERVAL 23 HOUR)::DATE AS night
FROM observations
LEFT JOIN month_labels ON month_label = lower(date_label)
WHERE ticker IS NOT NULL
