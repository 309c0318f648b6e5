SELECT ticker, frequency, section, metric, idx, period, preliminary, cell_text, amount
FROM cells
WHERE source = 'stored'
