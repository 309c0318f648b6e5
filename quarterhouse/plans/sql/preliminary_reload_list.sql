SELECT ticker, count(*) AS preliminary_quarters, min(period) AS oldest_period, held, fetched_at
FROM stored_quarters
JOIN latest_held_period USING (ticker)
JOIN stored_documents USING (ticker)
ANTI JOIN tickers_needing_load USING (ticker)
WHERE preliminary = 1
GROUP BY ALL
