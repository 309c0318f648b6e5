SELECT ticker, frequency, section, field,
       CASE WHEN element_count IS NULL THEN 'not_array'
            WHEN element_count < len(labels) THEN 'short'
            ELSE 'long' END AS problem,
       len(labels)::INTEGER AS label_count, element_count::INTEGER AS element_count
FROM (
    SELECT doc, frequency, section, metric AS field, len(elements) AS element_count FROM series
    UNION ALL
    SELECT doc, frequency, '', 'Preliminary', len(flags) FROM frequencies
)
JOIN frequencies USING (doc, frequency)
WHERE source = 'stored' AND labels IS NOT NULL AND element_count IS DISTINCT FROM len(labels)
