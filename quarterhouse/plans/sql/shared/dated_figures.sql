-- Every dated row with the figures that reports use.
WITH named AS (SELECT doc, frequency, idx, section || '/' || metric AS name, amount FROM cells)
SELECT doc, source, ticker, frequency, period, preliminary,
       max(amount) FILTER (name = 'income_statement/Revenue') AS revenue,
       max(amount) FILTER (name = 'income_statement/Net Income') AS net_income,
       max(amount) FILTER (name = 'balance_sheet/Total Assets') AS total_assets,
       max(amount) FILTER (name = 'balance_sheet/Total Liabilities') AS total_liabilities,
       max(amount) FILTER (name = 'balance_sheet/Total Equity') AS total_equity,
       max(amount) FILTER (name = 'cashflow_statement/Free Cash Flow') AS free_cash_flow,
       max(amount) FILTER (name = 'per_share_data_array/EPS (Diluted)') AS eps_diluted,
       max(amount) FILTER (name = 'per_share_data_array/Shares Outstanding (EOP)') AS shares,
       max(amount) FILTER (name = 'valuation_and_quality/Market Cap') AS market_cap,
       max(amount) FILTER (name = 'valuation_ratios/P/E Ratio') AS pe_ratio
FROM period_rows
LEFT JOIN named USING (doc, frequency, idx)
WHERE dated
GROUP BY ALL
