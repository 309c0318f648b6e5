SELECT line_no, ticker, row_number() OVER (ORDER BY line_no) - 1 AS list_pos,
       list_pos // greatest(count(*) OVER () // 2, 1) AS chunk
FROM ticker_list
