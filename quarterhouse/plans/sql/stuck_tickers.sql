WITH landed AS (
    SELECT versions.*
    FROM fetch_and_land_documents AS store
    JOIN versions ON versions.ticker = store.ticker
        AND versions.response_id IS NOT DISTINCT FROM store.response_id
)
SELECT ticker, published, held,
       CASE WHEN response_id IS NULL THEN 'nothing_landed'
            WHEN NOT valid THEN 'invalid_json'
            WHEN held IS NULL THEN 'no_quarters'
            ELSE 'answer_behind' END AS reason,
       coalesce(calls, 0) AS calls
FROM latest_published_period
LEFT JOIN landed USING (ticker)
LEFT JOIN (
    SELECT ticker, count(DISTINCT response_id) AS calls FROM api_responses GROUP BY ticker
) USING (ticker)
WHERE held IS NULL OR published > held
