WITH segment_series AS (
    SELECT doc, frequency, part.key AS segment, member.key AS metric,
           json_extract(member.value, '$[*]') AS found
    FROM frequencies,
         json_each(content -> '$.segment_figures') AS part,
         json_each(part.value) AS member
    WHERE source = 'stored' AND json_type(content, '$.segment_figures') = 'OBJECT'
      AND part.type = 'OBJECT'
)
SELECT ticker, frequency, segment, metric, idx, period, preliminary,
       CASE WHEN json_type(found[idx + 1]) = 'DOUBLE'
            THEN regexp_replace((found[idx + 1] ->> '$')::DECIMAL(38, 18)::VARCHAR, '\.?0*$', '')
            ELSE found[idx + 1] ->> '$' END AS cell_text,
       CASE WHEN regexp_full_match(cell_text, '-?[0-9]{1,15}(\.[0-9]+)?')
            THEN cell_text::DECIMAL(28, 6) END AS amount
FROM segment_series
JOIN period_rows USING (doc, frequency)
WHERE cell_text IS NOT NULL
