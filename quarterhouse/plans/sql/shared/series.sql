-- Every key of every section, with its elements if its value is an array.
SELECT doc, source, ticker, frequency, section, member.key AS metric,
       CASE WHEN member.type = 'ARRAY' THEN json_extract(member.value, '$[*]') END AS elements
FROM sections, json_each(metrics) AS member
