WITH RECURSIVE nights AS (
    SELECT (max(load_date) - INTERVAL 23 HOUR)::DATE + 1 AS call_night, 0::BIGINT AS done
    FROM observations
    UNION ALL
    SELECT call_night + 1, done + 2000 // day(last_day(call_night))
    FROM nights
    WHERE done < (SELECT count(*) FROM queue)
)
SELECT ticker, priority, call_night FROM queue ASOF JOIN nights ON priority > done
