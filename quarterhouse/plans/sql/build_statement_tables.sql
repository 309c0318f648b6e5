SELECT frequency || '_' || section AS table_name, metric, coalesce(axis.row_count, 0) AS row_count,
       count(cell_text) AS filled, min(cell_text) AS min_text, max(cell_text) AS max_text
FROM discover_metric_keys
LEFT JOIN statement_facts USING (frequency, section, metric)
LEFT JOIN (
    SELECT frequency, count(*) AS row_count FROM period_axis GROUP BY frequency
) AS axis USING (frequency)
GROUP BY ALL
