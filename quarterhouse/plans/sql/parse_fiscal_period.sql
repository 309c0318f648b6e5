SELECT text, count(*) AS count,
       CASE WHEN regexp_full_match(text, '[0-9]{4}-(0[1-9]|1[0-2])')
            THEN (text || '-01')::DATE END AS period
FROM lateral_flatten_array
GROUP BY text
