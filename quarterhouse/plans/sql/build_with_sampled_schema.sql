WITH sampled AS (
    SELECT frequency, section, metric, true AS found
    FROM series
    WHERE source = 'stored' AND ticker = (SELECT min(ticker) FROM stored_documents)
)
SELECT frequency, section, metric, (SELECT min(ticker) FROM stored_documents) AS schema_ticker,
       found IS NOT NULL AS kept, count(cell_text) FILTER (found) AS cells_written,
       count(cell_text) FILTER (found IS NULL) AS cells_lost
FROM discover_metric_keys
LEFT JOIN sampled USING (frequency, section, metric)
LEFT JOIN statement_facts USING (frequency, section, metric)
GROUP BY frequency, section, metric, found
