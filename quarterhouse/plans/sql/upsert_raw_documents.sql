SELECT DISTINCT ON (ticker) ticker,
       CASE WHEN source = 'stored' THEN 'kept'
            WHEN ticker IN (SELECT ticker FROM stored_documents) THEN 'replaced'
            ELSE 'inserted' END AS action,
       response_id, fetched_at, sha256(body) AS body_sha256
FROM versions
ORDER BY version_no DESC
