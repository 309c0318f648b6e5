WITH newest AS (SELECT DISTINCT ON (ticker) doc FROM versions ORDER BY version_no DESC)
SELECT axis.ticker, axis.fiscal_year, axis.preliminary,
       max(cell_text) FILTER (metric = 'Revenue') AS revenue,
       max(cell_text) FILTER (metric = 'Net Income') AS net_income,
       max(cell_text) FILTER (metric = 'Tax Expense') AS tax_expense
FROM period_rows AS axis
JOIN newest USING (doc)
LEFT JOIN (SELECT * FROM cells WHERE section = 'income_statement') USING (doc, frequency, idx)
WHERE frequency = 'quarterly'
GROUP BY axis.ticker, idx, axis.fiscal_year, axis.preliminary
