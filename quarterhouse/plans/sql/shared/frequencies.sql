-- Both frequencies of every valid body, with their axis arrays; null where one is no array.
SELECT doc, source, ticker, frequency,
       json_extract(body, '$.financials.' || frequency) AS content,
       CASE WHEN json_type(content, '$."Fiscal Year"') = 'ARRAY'
            THEN json_extract(content, '$."Fiscal Year"[*]') END AS labels,
       CASE WHEN json_type(content, '$.Preliminary') = 'ARRAY'
            THEN json_extract(content, '$.Preliminary[*]') END AS flags
FROM (SELECT *, unnest(['annuals', 'quarterly']) AS frequency FROM valid_bodies)
