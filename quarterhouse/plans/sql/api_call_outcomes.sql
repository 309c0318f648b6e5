WITH compared AS (
    SELECT *, max(held) OVER earlier AS known,
           last_value(if(held IS NULL, NULL, body) IGNORE NULLS) OVER earlier AS last_body
    FROM versions
    WINDOW earlier AS (
        PARTITION BY ticker ORDER BY version_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT response_id, calls.ticker, held AS latest_period,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN held IS NULL THEN 'unusable'
            WHEN known IS NULL THEN 'first'
            WHEN held > known THEN 'new_period'
            WHEN body = last_body THEN 'identical'
            ELSE 'changed' END AS outcome
FROM (SELECT DISTINCT response_id, ticker, http_status FROM api_responses) AS calls
LEFT JOIN compared USING (response_id)
