SELECT frequency, section, metric, count(amount) AS number_cells,
       count(*) FILTER (cell_text IN ('-', 'N/A', '')) AS placeholder_cells,
       count(*) FILTER (cell_text NOT IN ('-', 'N/A', '') AND amount IS NULL) AS other_cells,
       count(idx) FILTER (cell_text IS NULL) AS null_cells,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM discover_metric_keys
LEFT JOIN period_axis USING (frequency)
LEFT JOIN statement_facts USING (ticker, frequency, section, metric, idx)
GROUP BY ALL
