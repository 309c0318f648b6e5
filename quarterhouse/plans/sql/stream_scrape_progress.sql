SELECT date_trunc('hour', load_date) AS hour_start, sum(copies)::BIGINT AS received,
       count(*) AS distinct_rows,
       count(*) FILTER (ticker IS NULL OR period IS NULL) AS unusable_rows,
       count(DISTINCT ticker) AS tickers
FROM (SELECT *, count(*) AS copies FROM observations GROUP BY ALL)
LEFT JOIN month_labels ON month_label = lower(date_label)
GROUP BY hour_start
