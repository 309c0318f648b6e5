SELECT ticker, first_value(ticker) OVER company AS call_ticker,
       nth_value(ticker, 2) OVER company AS fallback_ticker
FROM tickers_needing_load
LEFT JOIN same_company_groups USING (ticker)
LEFT JOIN (
    SELECT ticker, max(fetched_at) AS usable_at
    FROM versions
    WHERE source = 'response' AND held IS NOT NULL
    GROUP BY ticker
) USING (ticker)
WINDOW company AS (
    PARTITION BY coalesce(group_ticker, ticker) ORDER BY usable_at DESC NULLS LAST, ticker
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
