SELECT date_label, count(*) AS count, period
FROM observations
LEFT JOIN month_labels ON month_label = lower(date_label)
GROUP BY ALL
