WITH answers AS (
    SELECT doc, 'quarterly' AS frequency, date_trunc('month', fetched_at)::DATE AS fetch_month
    FROM bodies
    WHERE source = 'response'
),
active AS (
    SELECT section, fetch_month, count(*) AS section_documents
    FROM sections
    JOIN answers USING (doc, frequency)
    GROUP BY ALL
),
found AS (
    SELECT section, metric, fetch_month, count(*) AS documents
    FROM series
    JOIN answers USING (doc, frequency)
    GROUP BY ALL
)
SELECT section, metric, fetch_month, section_documents, coalesce(documents, 0) AS key_documents,
       CASE sign(key_documents)
            - sign(lag(key_documents) OVER (PARTITION BY section, metric ORDER BY fetch_month))
            WHEN 1 THEN 'appeared' WHEN -1 THEN 'vanished' ELSE 'none' END AS drift
FROM (SELECT DISTINCT section, metric FROM found)
JOIN active USING (section)
LEFT JOIN found USING (section, metric, fetch_month)
