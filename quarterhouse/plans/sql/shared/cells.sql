-- Every non-null cell of a period row.
SELECT period_rows.*, section, metric, cell_text, number::DECIMAL(28, 6) AS amount
FROM period_rows
JOIN elements USING (doc, frequency, idx)
WHERE section <> '' AND cell_text IS NOT NULL
