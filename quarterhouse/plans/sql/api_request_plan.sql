SELECT ticker, 'https://api.example/API_KEY/statements/' || ticker AS request_url,
       'documents/' || ticker || '.json' AS object_key,
       ticker IN (SELECT ticker FROM stored_documents) AS replaces
FROM tickers_needing_load
