WITH changes AS (
    SELECT ticker, period, metric, amount, fetched_at, version_no
    FROM cells
    JOIN versions USING (doc, ticker)
    WHERE frequency = 'quarterly' AND section = 'income_statement' AND dated AND amount IS NOT NULL
    QUALIFY amount IS DISTINCT FROM
        lag(amount) OVER (PARTITION BY ticker, period, metric ORDER BY version_no)
)
SELECT ticker, period, metric, (row_number() OVER runs)::INTEGER AS revision, amount,
       fetched_at AS valid_from, lead(fetched_at) OVER runs AS valid_to
FROM changes
WINDOW runs AS (PARTITION BY ticker, period, metric ORDER BY version_no)
