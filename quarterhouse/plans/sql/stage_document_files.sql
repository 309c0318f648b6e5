SELECT bodies.file_path, bodies.ticker, strlen(bodies.body) AS body_bytes,
       CASE WHEN valid_bodies.body IS NULL THEN 'invalid'
            WHEN json_type(valid_bodies.body, '$.financials') = 'OBJECT' THEN 'ok'
            ELSE 'no_financials' END AS state,
       annual_labels::INTEGER AS annual_labels, quarterly_labels::INTEGER AS quarterly_labels
FROM bodies
LEFT JOIN valid_bodies USING (doc)
LEFT JOIN (
    SELECT doc, max(len(labels)) FILTER (frequency = 'annuals') AS annual_labels,
           max(len(labels)) FILTER (frequency = 'quarterly') AS quarterly_labels
    FROM frequencies
    GROUP BY doc
) USING (doc)
WHERE bodies.source = 'file'
