SELECT ticker, section, metric, idx, cell_text AS text, number
FROM elements
JOIN bodies USING (doc)
WHERE source = 'stored' AND frequency = 'quarterly'
