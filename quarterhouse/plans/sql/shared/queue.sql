-- The work list in order of urgency.
SELECT ticker,
       row_number() OVER (ORDER BY held IS NOT NULL, months_behind DESC, ticker) AS priority,
       published, held, months_behind
FROM freshness_report
SEMI JOIN tickers_needing_load USING (ticker)
