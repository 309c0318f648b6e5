-- Every label, flag and cell of any body that the strict column types refuse.
SELECT doc, source, ticker, frequency, idx, section, metric AS field, 'value_too_long' AS problem,
       cell_text AS bad_text
FROM cells
WHERE length(cell_text) > 20
UNION ALL
SELECT doc, source, ticker, frequency, idx, '', 'Fiscal Year', 'label_too_long', fiscal_year
FROM period_rows
WHERE length(fiscal_year) > 10
UNION ALL
SELECT doc, source, ticker, frequency, idx, '', 'Fiscal Year', 'label_not_date', fiscal_year
FROM period_rows
WHERE frequency = 'quarterly' AND fiscal_year IS NOT NULL AND period IS NULL
UNION ALL
SELECT doc, source, ticker, frequency, idx, '', 'Preliminary', 'bad_flag', flag_text
FROM period_rows
WHERE flag_text IS NOT NULL AND preliminary IS NULL
