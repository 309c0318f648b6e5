-- Labels joined to flags by position. The last row of each period is its dated row.
SELECT doc, source, ticker, frequency, idx, label.cell_text AS fiscal_year,
       flag.cell_text AS flag_text,
       TRY_CAST(flag.number::DECIMAL(38, 0) AS INTEGER) AS preliminary,
       CASE WHEN regexp_full_match(fiscal_year, '[0-9]{4}-(0[1-9]|1[0-2])')
            THEN (fiscal_year || '-01')::DATE END AS period,
       period IS NOT NULL AND idx = max(idx) OVER (PARTITION BY doc, frequency, period) AS dated
FROM elements AS label
JOIN elements AS flag USING (doc, frequency, section, idx)
JOIN bodies USING (doc)
WHERE section = '' AND label.metric = 'Fiscal Year' AND flag.metric = 'Preliminary'
