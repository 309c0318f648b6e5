SELECT (fetched_at - INTERVAL 23 HOUR)::DATE AS night, coalesce(sizes, '') AS layout, replacements,
       count(*) AS pages, min(fetch_id) AS first_fetch_id
FROM repair_page_html
JOIN ticker_pages USING (fetch_id)
LEFT JOIN (
    SELECT fetch_id, string_agg(data_rows, ',' ORDER BY table_idx) AS sizes
    FROM table_sizes
    GROUP BY fetch_id
) USING (fetch_id)
GROUP BY ALL
