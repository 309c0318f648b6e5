SELECT ticker, date_label, value_text AS shares_outstanding, fetched_at AS load_date
FROM lookup_ticker_pages
JOIN page_pairs USING (fetch_id)
WHERE table_idx = 1 AND recency <= 5
