WITH observed AS (
    SELECT ticker, max(period) AS published, true AS seen
    FROM stage_observation_files
    LEFT JOIN month_labels ON month_label = lower(date_label)
    WHERE ticker IS NOT NULL
    GROUP BY ticker
),
winners AS (
    SELECT DISTINCT ON (ticker) ticker, doc, source
    FROM bodies
    WHERE source <> 'response'
    ORDER BY source = 'stored', fetched_at DESC, file_path DESC
)
SELECT ticker, coalesce(source, 'none') AS origin, published, held AS held_before, held_after,
       coalesce(seen AND (held IS NULL OR published > held), false) AS listed,
       coalesce(seen AND (held_after IS NULL OR published > held_after), false) AS still_listed,
       coalesce(filled, 0) AS filled
FROM observed
FULL JOIN winners USING (ticker)
LEFT JOIN latest_held_period USING (ticker)
LEFT JOIN (
    SELECT doc, max(period) AS held_after
    FROM period_rows
    WHERE frequency = 'quarterly'
    GROUP BY doc
) USING (doc)
LEFT JOIN (SELECT doc, count(*) AS filled FROM cells GROUP BY doc) USING (doc)
