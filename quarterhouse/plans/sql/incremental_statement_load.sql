WITH winners AS (
    SELECT DISTINCT ON (ticker) doc
    FROM bodies
    WHERE source <> 'response'
    ORDER BY source = 'stored', fetched_at DESC, file_path DESC
)
SELECT ticker, fiscal_year, preliminary, metric, cell_text, source = 'file' AS reloaded
FROM cells
SEMI JOIN winners USING (doc)
WHERE frequency = 'quarterly' AND section = 'income_statement'
