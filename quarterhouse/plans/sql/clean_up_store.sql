WITH watched AS (SELECT ticker FROM ticker_list WHERE ticker IS NOT NULL),
uploads AS (
    SELECT *, regexp_extract(file_path, '[^/]*$') LIKE 'fundamental%.csv' AS matches,
           (modified_at - INTERVAL 23 HOUR)::DATE AS night
    FROM observation_files
)
SELECT 'stored_documents' AS source_table, ticker AS object_key, strlen(body) AS body_bytes,
       CASE WHEN ticker IN (FROM watched) THEN 'keep' ELSE 'unlisted' END AS decision
FROM stored_documents
UNION ALL
SELECT 'observation_files', file_path, strlen(body),
       CASE WHEN NOT matches THEN 'stray'
            WHEN night < (SELECT max(night) FROM uploads WHERE matches) THEN 'old_run'
            ELSE 'keep' END
FROM uploads
UNION ALL
SELECT 'document_files', file_path, strlen(body),
       CASE WHEN NOT ends_with(file_path, '.json') THEN 'stray'
            WHEN regexp_extract(file_path, '([^/]*)\.json$', 1) IN (FROM watched) THEN 'keep'
            ELSE 'unlisted' END
FROM document_files
