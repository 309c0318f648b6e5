SELECT ticker, frequency, period, total_assets, total_liabilities, total_equity,
       (total_assets - total_liabilities - total_equity)::DECIMAL(28, 6) AS difference
FROM dated_figures
WHERE source = 'stored' AND difference <> 0
