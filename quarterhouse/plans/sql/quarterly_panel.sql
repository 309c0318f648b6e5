SELECT ticker, period, preliminary, revenue, net_income, total_assets, total_equity,
       free_cash_flow, eps_diluted, market_cap, pe_ratio
FROM stored_quarters
