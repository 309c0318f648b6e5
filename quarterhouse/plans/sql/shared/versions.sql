-- Each ticker's stored document and successful answers, numbered from oldest to newest.
SELECT bodies.*, held, doc IN (SELECT doc FROM valid_bodies) AS valid,
       row_number() OVER (
           PARTITION BY ticker ORDER BY fetched_at, response_id NULLS FIRST
       ) AS version_no
FROM bodies
LEFT JOIN (
    SELECT doc, max(period) AS held FROM period_rows WHERE frequency = 'quarterly' GROUP BY doc
) USING (doc)
WHERE source <> 'file'
