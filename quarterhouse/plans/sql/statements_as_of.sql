WITH month_ends AS (SELECT DISTINCT last_day(fetched_at) + 1 AS as_of FROM api_responses)
SELECT DISTINCT ON (as_of, ticker)
       as_of, ticker, fetched_at AS version_at, period, preliminary, revenue, net_income
FROM versions
JOIN dated_figures USING (doc, ticker)
JOIN month_ends ON fetched_at < as_of
WHERE frequency = 'quarterly'
ORDER BY version_no DESC, period DESC
