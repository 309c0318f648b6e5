-- A template for each of the twelve tables.
SELECT ticker, axis.fiscal_year, axis.preliminary, {columns}
FROM period_axis AS axis
LEFT JOIN (SELECT * FROM statement_facts WHERE section = '{section}') USING (ticker, frequency, idx)
WHERE frequency = '{frequency}'
GROUP BY ticker, idx, axis.fiscal_year, axis.preliminary
