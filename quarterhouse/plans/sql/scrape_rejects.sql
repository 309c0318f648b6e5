SELECT line_no, listed.ticker,
       CASE WHEN attempts IS NULL THEN 'no_ticker'
            WHEN attempts = 0 THEN 'never_fetched'
            WHEN fetch_id IS NULL THEN 'fetch_failed'
            ELSE fault END AS reason,
       fetch_id
FROM ticker_list AS listed
LEFT JOIN lookup_ticker_pages USING (line_no)
LEFT JOIN filter_parsable_pages USING (fetch_id)
WHERE reason IS NOT NULL
