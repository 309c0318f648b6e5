-- The text and number of every array element. Labels and flags stand under the empty section.
WITH arrays AS (
    SELECT doc, frequency, section, metric, elements FROM series
    UNION ALL SELECT doc, frequency, '', 'Fiscal Year', labels FROM frequencies
    UNION ALL SELECT doc, frequency, '', 'Preliminary', flags FROM frequencies
)
SELECT doc, frequency, section, metric, idx,
       CASE WHEN json_type(element) = 'DOUBLE'
            THEN regexp_replace((element ->> '$')::DECIMAL(38, 18)::VARCHAR, '\.?0*$', '')
            ELSE element ->> '$' END AS cell_text,
       CASE WHEN regexp_full_match(cell_text, '-?[0-9]{1,15}(\.[0-9]+)?')
            THEN cell_text END AS number
FROM (
    SELECT * EXCLUDE (elements), unnest(elements) AS element,
           (generate_subscripts(elements, 1) - 1)::INTEGER AS idx
    FROM arrays
)
