SELECT ticker, max(period) AS held, count(*) AS statement_rows
FROM period_axis
WHERE frequency = 'quarterly'
GROUP BY ticker
