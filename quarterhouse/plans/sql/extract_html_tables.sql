SELECT fetch_id, (generate_subscripts(found, 1) - 1)::INTEGER AS table_idx,
       unnest(found) AS table_html
FROM (
    SELECT fetch_id, regexp_extract_all(
               repaired_html, '(?is)<table(?:[\s/][^>]*)?>(.*?)</table(?:[\s/][^>]*)?>', 1
           ) AS found
    FROM repair_page_html
)
