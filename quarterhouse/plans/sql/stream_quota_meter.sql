SELECT call_day, calls,
       sum(calls) OVER (PARTITION BY last_day(call_day) ORDER BY call_day)::BIGINT AS month_to_date,
       month_to_date > 2000 AS over_allowance
FROM (
    SELECT fetched_at::DATE AS call_day, count(DISTINCT response_id) AS calls
    FROM api_responses
    GROUP BY call_day
)
