WITH RECURSIVE nights AS (
    SELECT ticker, night, max(period) AS published,
           row_number() OVER (PARTITION BY ticker ORDER BY night) AS step
    FROM sightings
    GROUP BY ticker, night
),
offers AS MATERIALIZED (
    SELECT DISTINCT ON (nights.ticker, night) nights.*,
           {'fetched_at': fetched_at, 'response_id': response_id, 'held': held} AS offer
    FROM nights
    LEFT JOIN versions ON versions.ticker = nights.ticker AND source = 'response'
        AND (fetched_at - INTERVAL 23 HOUR)::DATE <= night
    ORDER BY version_no DESC
),
replay AS (
    SELECT nights.ticker, 0::BIGINT AS step, night, false AS due, held AS held_before,
           {'fetched_at': fetched_at, 'response_id': response_id, 'held': held} AS document
    FROM nights
    LEFT JOIN versions ON versions.ticker = nights.ticker AND source = 'stored'
    WHERE nights.step = 1
    UNION ALL
    SELECT offers.ticker, offers.step, offers.night,
           document.held IS NULL OR published > document.held AS is_due, document.held,
           CASE WHEN is_due AND offer.fetched_at >= coalesce(document.fetched_at, offer.fetched_at)
                THEN offer ELSE document END
    FROM replay
    JOIN offers ON offers.ticker = replay.ticker AND offers.step = replay.step + 1
)
SELECT night, ticker, held_before, document.held AS held_after, document.response_id
FROM replay
WHERE due
