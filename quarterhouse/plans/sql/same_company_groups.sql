WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT one.ticker, other.ticker AS linked
    FROM stored_quarters AS one
    JOIN stored_quarters AS other USING (period, revenue, net_income, total_assets)
    WHERE revenue <> 0
),
reach AS (
    SELECT ticker, ticker AS reached FROM stored_documents
    UNION
    SELECT reach.ticker, linked FROM reach JOIN links ON links.ticker = reached
)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size FROM reach GROUP BY ticker
