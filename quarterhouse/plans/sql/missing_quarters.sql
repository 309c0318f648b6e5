WITH neighbours AS (
    SELECT ticker, period AS previous_period,
           lead(period) OVER (PARTITION BY ticker ORDER BY period) AS next_period
    FROM stored_quarters
)
SELECT ticker,
       unnest(range(previous_period + INTERVAL 3 MONTH, next_period, INTERVAL 3 MONTH))::DATE
           AS missing_period,
       previous_period, next_period
FROM neighbours
