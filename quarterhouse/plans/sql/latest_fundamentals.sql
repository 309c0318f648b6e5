SELECT ticker, max(period) AS held,
       arg_max(revenue, period) AS revenue,
       max(period) FILTER (revenue IS NOT NULL) AS revenue_period,
       arg_max(total_assets, period) AS total_assets,
       max(period) FILTER (total_assets IS NOT NULL) AS assets_period,
       arg_max(market_cap, period) AS market_cap,
       max(period) FILTER (market_cap IS NOT NULL) AS cap_period
FROM (SELECT DISTINCT ticker FROM ticker_list WHERE ticker <> '')
LEFT JOIN stored_quarters USING (ticker)
GROUP BY ticker
