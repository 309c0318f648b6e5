-- The data rows and the columns of every table.
SELECT fetch_id, table_idx, count(DISTINCT row_idx) AS data_rows, count(DISTINCT col_idx) AS width
FROM extract_html_tables
LEFT JOIN page_table_cells USING (fetch_id, table_idx)
GROUP BY ALL
