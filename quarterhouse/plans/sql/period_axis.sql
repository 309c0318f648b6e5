SELECT ticker, frequency, idx, fiscal_year, period, preliminary
FROM period_rows
WHERE source = 'stored'
