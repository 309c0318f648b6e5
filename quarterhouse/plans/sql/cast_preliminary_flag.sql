SELECT text, count(*) AS count, TRY_CAST(number::DECIMAL(38, 0) AS INTEGER) AS preliminary
FROM stored_quarterly_elements
WHERE section = '' AND metric = 'Preliminary'
GROUP BY ALL
