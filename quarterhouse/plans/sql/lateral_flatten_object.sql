SELECT ticker, metric AS key, idx, text
FROM stored_quarterly_elements
WHERE section = 'income_statement'
