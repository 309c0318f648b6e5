WITH called AS (
    SELECT calls.ticker, (calls.fetched_at - INTERVAL 23 HOUR)::DATE AS night,
           count(DISTINCT response_id) AS calls, max(held) AS delivered
    FROM api_responses AS calls
    LEFT JOIN versions USING (response_id)
    GROUP BY ALL
)
SELECT ticker, night, calls, announced, delivered,
       CASE WHEN announced IS NULL THEN 'unannounced'
            WHEN delivered IS NULL THEN 'undelivered'
            WHEN delivered < announced THEN 'behind'
            ELSE 'confirmed' END AS verdict
FROM called
LEFT JOIN (
    SELECT ticker, night, max(period) AS announced FROM sightings GROUP BY ALL
) USING (ticker, night)
