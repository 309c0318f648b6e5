SELECT ticker, idx, text
FROM stored_quarterly_elements
WHERE section = '' AND metric = 'Fiscal Year'
