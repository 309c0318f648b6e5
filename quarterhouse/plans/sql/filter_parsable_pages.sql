SELECT fetch_id, url,
       CASE WHEN data_rows IS NULL THEN 'no_table'
            WHEN data_rows <> 2 THEN 'wrong_row_count'
            WHEN width = 1 THEN 'no_periods' END AS fault
FROM ticker_pages
LEFT JOIN (SELECT * FROM table_sizes WHERE table_idx = 1) USING (fetch_id)
WHERE http_status = 200
