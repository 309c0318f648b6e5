WITH table_rows AS (
    SELECT fetch_id, table_idx, generate_subscripts(found, 1) AS place, unnest(found) AS row_html
    FROM (
        SELECT *, regexp_extract_all(
                   table_html, '(?is)<tr(?:[\s/][^>]*)?>(.*?)</tr(?:[\s/][^>]*)?>', 1
               ) AS found
        FROM extract_html_tables
    )
),
data_rows AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, table_idx ORDER BY place) - 1 AS row_idx
    FROM (
        SELECT *, '(?is)<(t[dh])(?:[\s/][^>]*)?>(.*?)</t[dh](?:[\s/][^>]*)?>' AS cell,
               regexp_extract_all(row_html, cell, 1) AS tags,
               regexp_extract_all(row_html, cell, 2) AS contents
        FROM table_rows
    )
    WHERE contains(lower(array_to_string(tags, ' ')), 'td')
)
SELECT fetch_id, table_idx, row_idx::INTEGER AS row_idx, col_idx::INTEGER AS col_idx,
       nullif(regexp_replace(content, '<[^>]*>', '', 'g')
              .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
              .replace('&nbsp;', ' ').replace('&amp;', '&')
              .regexp_replace('[[:space:]]+', ' ', 'g').trim(' '), '') AS cell_text
FROM (
    SELECT *, generate_subscripts(contents, 1) - 1 AS col_idx, unnest(contents) AS content
    FROM data_rows
)
