SELECT DISTINCT ON (ticker, period)
       ticker, period, value_text AS shares_outstanding, fetch_id, fetched_at
FROM (SELECT DISTINCT ticker, url FROM lookup_ticker_pages)
JOIN ticker_pages USING (url)
JOIN page_pairs USING (fetch_id)
JOIN month_labels ON month_label = lower(date_label)
WHERE table_idx = 1 AND recency <= 5
ORDER BY fetched_at DESC, fetch_id DESC, recency
