SELECT frequency, section, metric,
       row_number() OVER (PARTITION BY frequency, section ORDER BY metric)::INTEGER AS column_no,
       count(*) AS documents, count(elements) AS array_documents
FROM series
WHERE source = 'stored'
GROUP BY frequency, section, metric
