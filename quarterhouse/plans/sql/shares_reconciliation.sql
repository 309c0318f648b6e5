WITH scraped AS (
    SELECT DISTINCT ON (ticker, period) ticker, period, load_date AS seen_at,
           TRY_CAST(replace(shares_outstanding, ',', '') AS DECIMAL(28, 6)) AS page_shares
    FROM sightings
    WHERE regexp_full_match(replace(shares_outstanding, ',', ''), '-?[0-9]{1,15}(\.[0-9]+)?')
    ORDER BY seen_at DESC, page_shares DESC
)
SELECT ticker, period, seen_at, page_shares, shares AS held_shares,
       (page_shares - shares)::DECIMAL(28, 6) AS difference
FROM scraped
JOIN stored_quarters USING (ticker, period)
WHERE shares IS NOT NULL
