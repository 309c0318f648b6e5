SELECT * FROM upsert_raw_documents SEMI JOIN tickers_needing_load USING (ticker)
UNION ALL
SELECT ticker, 'kept', NULL, fetched_at, sha256(body)
FROM stored_documents
ANTI JOIN tickers_needing_load USING (ticker)
