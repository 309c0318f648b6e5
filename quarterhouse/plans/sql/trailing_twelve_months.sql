SELECT ends.ticker, ends.period, count(*)::INTEGER AS quarters_found,
       if(count(q.revenue) = 4, sum(q.revenue), NULL)::DECIMAL(28, 6) AS revenue_ttm,
       if(count(q.net_income) = 4, sum(q.net_income), NULL)::DECIMAL(28, 6) AS net_income_ttm,
       if(count(q.free_cash_flow) = 4, sum(q.free_cash_flow), NULL)::DECIMAL(28, 6)
           AS free_cash_flow_ttm
FROM stored_quarters AS ends
JOIN stored_quarters AS q
    ON q.ticker = ends.ticker AND date_diff('month', q.period, ends.period) IN (0, 3, 6, 9)
GROUP BY ends.ticker, ends.period
