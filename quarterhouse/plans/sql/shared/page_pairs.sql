-- The label and value of each column after the first, in tables of exactly two data rows.
SELECT fetch_id, table_idx, col_idx - 1 AS pos,
       max(cell_text) FILTER (row_idx = 0) AS date_label,
       max(cell_text) FILTER (row_idx = 1) AS value_text,
       row_number() OVER (PARTITION BY fetch_id, table_idx ORDER BY col_idx DESC) AS recency
FROM page_table_cells
SEMI JOIN (
    SELECT fetch_id, table_idx FROM page_table_cells GROUP BY ALL HAVING max(row_idx) = 1
) USING (fetch_id, table_idx)
WHERE col_idx > 0
GROUP BY fetch_id, table_idx, col_idx
