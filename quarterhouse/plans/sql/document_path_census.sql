WITH RECURSIVE nodes AS (
    SELECT ticker, '' AS json_path, 0 AS depth, body::JSON AS node
    FROM valid_bodies
    WHERE source = 'stored'
    UNION ALL
    SELECT ticker, json_path || '/' || replace(replace(member.key, '~', '~0'), '/', '~1'),
           depth + 1, member.value
    FROM nodes, json_each(node) AS member
    WHERE json_type(node) = 'OBJECT'
)
SELECT json_path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE coalesce(lower(json_type(node)), 'null') END AS kind,
       depth, count(*) AS documents, min(ticker) AS first_ticker
FROM nodes
GROUP BY ALL
