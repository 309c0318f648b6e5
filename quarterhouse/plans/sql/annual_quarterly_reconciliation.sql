WITH flows AS (
    SELECT *
    FROM cells
    WHERE source = 'stored' AND dated AND amount IS NOT NULL
      AND section || '/' || metric IN ('income_statement/Revenue', 'income_statement/Net Income',
                                       'cashflow_statement/Operating Cash Flow')
)
SELECT years.ticker, years.period, years.metric, years.amount AS annual_amount,
       count(quarters.amount)::INTEGER AS quarters_found,
       CASE WHEN quarters_found = 4 THEN sum(quarters.amount)::DECIMAL(28, 6) END AS quarter_sum,
       (annual_amount - quarter_sum)::DECIMAL(28, 6) AS difference
FROM flows AS years
LEFT JOIN flows AS quarters ON quarters.frequency = 'quarterly'
    AND quarters.ticker = years.ticker AND quarters.metric = years.metric
    AND date_diff('month', quarters.period, years.period) IN (0, 3, 6, 9)
WHERE years.frequency = 'annuals'
GROUP BY years.ticker, years.period, years.metric, years.amount
