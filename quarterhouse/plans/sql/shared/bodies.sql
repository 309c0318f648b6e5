-- Every stored document, distinct successful answer and document file, under one id.
SELECT 'stored ' || ticker AS doc, 'stored' AS source, ticker, fetched_at,
       NULL::BIGINT AS response_id, NULL::VARCHAR AS file_path, body
FROM stored_documents
UNION ALL
SELECT DISTINCT 'response ' || response_id, 'response', ticker, fetched_at, response_id, NULL, body
FROM api_responses
WHERE http_status = 200
UNION ALL
SELECT 'file ' || file_path, 'file', regexp_extract(file_path, '([^/]*)\.json$', 1), modified_at,
       NULL, file_path, body
FROM document_files
WHERE ends_with(file_path, '.json')
