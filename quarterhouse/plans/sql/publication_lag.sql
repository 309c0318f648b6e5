WITH firsts AS (
    SELECT ticker, period, min(load_date) AS first_seen
    FROM sightings
    WHERE period IS NOT NULL
    GROUP BY ALL
)
SELECT firsts.ticker, firsts.period, first_seen, max(earlier.load_date) AS last_without,
       ((first_seen - INTERVAL 23 HOUR)::DATE - last_day(firsts.period))::INTEGER AS lag_days
FROM firsts
JOIN sightings AS earlier ON earlier.ticker = firsts.ticker AND earlier.load_date < first_seen
WHERE earlier.period IS NOT NULL
GROUP BY firsts.ticker, firsts.period, first_seen
HAVING max(earlier.period) < firsts.period
