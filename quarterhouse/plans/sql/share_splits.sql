WITH last_scrape AS (
    SELECT *, page_shares::DOUBLE / held_shares::DOUBLE AS ratio
    FROM shares_reconciliation
    QUALIFY seen_at = max(seen_at) OVER (PARTITION BY ticker)
)
SELECT ticker, seen_at, count(*) AS quarters,
       sum(page_shares)::DOUBLE / sum(held_shares)::DOUBLE AS factor
FROM last_scrape
WHERE page_shares > 0 AND held_shares > 0
GROUP BY ticker, seen_at
HAVING quarters > 1 AND max(ratio) / min(ratio) <= 1.02 AND greatest(factor, 1 / factor) >= 1.2
