WITH axes AS (
    SELECT doc, ticker, source, frequency, count(*) AS row_count, max(period) AS latest_period,
           unnest(['balance_sheet', 'cashflow_statement', 'income_statement',
                   'per_share_data_array', 'valuation_and_quality', 'valuation_ratios']) AS section
    FROM period_rows
    SEMI JOIN store_after_night USING (doc)
    GROUP BY doc, ticker, source, frequency
)
SELECT frequency || '_' || section AS table_name, ticker, source = 'response' AS reloaded,
       row_count, coalesce(filled, 0) AS filled, latest_period
FROM axes
LEFT JOIN (
    SELECT doc, frequency, section, count(*) AS filled FROM cells GROUP BY ALL
) USING (doc, frequency, section)
