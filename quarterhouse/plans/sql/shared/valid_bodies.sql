-- The bodies that are one JSON value with no key twice in an object.
WITH RECURSIVE well_formed AS MATERIALIZED (SELECT * FROM bodies WHERE json_valid(body)),
nodes AS (
    SELECT doc, body::JSON AS node FROM well_formed
    UNION ALL
    SELECT doc, unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM nodes
    WHERE contains(node, '{')
)
SELECT *
FROM well_formed
WHERE doc NOT IN (SELECT doc FROM nodes WHERE list_unique(json_keys(node)) < len(json_keys(node)))
