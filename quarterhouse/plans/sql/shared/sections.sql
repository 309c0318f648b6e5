-- The six sections, where they are objects.
SELECT doc, source, ticker, frequency, section, json_extract(content, '$.' || section) AS metrics
FROM (
    SELECT *, unnest(['balance_sheet', 'cashflow_statement', 'income_statement',
                      'per_share_data_array', 'valuation_and_quality',
                      'valuation_ratios']) AS section
    FROM frequencies
)
WHERE json_type(content, '$.' || section) = 'OBJECT'
