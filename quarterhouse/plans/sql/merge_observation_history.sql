WITH dated AS (
    SELECT *
    FROM union_observation_batches
    JOIN month_labels ON month_label = lower(date_label)
    WHERE ticker IS NOT NULL
),
states AS (
    SELECT merged, ticker, period, min(load_date) AS first_seen, max(load_date) AS last_seen,
           first(shares_outstanding ORDER BY load_date DESC, shares_outstanding DESC NULLS LAST)
               AS shares_outstanding
    FROM (
        SELECT *, true AS merged FROM dated
        UNION ALL
        SELECT *, false FROM dated WHERE batch = 'history'
    )
    GROUP BY ALL
)
SELECT later.* EXCLUDE (merged),
       CASE WHEN earlier.ticker IS NULL THEN 'inserted'
            WHEN earlier.first_seen = later.first_seen AND earlier.last_seen = later.last_seen
                 AND earlier.shares_outstanding IS NOT DISTINCT FROM later.shares_outstanding
                THEN 'kept'
            ELSE 'updated' END AS action
FROM states AS later
LEFT JOIN states AS earlier
    ON earlier.ticker = later.ticker AND earlier.period = later.period AND NOT earlier.merged
WHERE later.merged
