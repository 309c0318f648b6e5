WITH found AS (
    SELECT 'scrape' AS stage, ticker, 'label_not_date' AS problem, date_label AS bad_text
    FROM scrape_observations
    ANTI JOIN month_labels ON month_label = lower(date_label)
    WHERE date_label IS NOT NULL
    UNION ALL
    SELECT 'work_list', ticker, problem, bad_text
    FROM unfit_texts
    WHERE source = 'stored' AND problem = 'label_not_date'
    UNION ALL
    SELECT 'build', ticker, problem, bad_text
    FROM unfit_texts
    SEMI JOIN store_after_night USING (doc)
)
SELECT stage, ticker, problem, count(*) AS violations, min(bad_text) AS min_text,
       CASE WHEN stage = 'scrape'
            THEN 'https://quotes.example/shares/' || replace(ticker, ' ', '%20') || '/history'
            ELSE 'documents/' || ticker || '.json' END AS source
FROM found
GROUP BY stage, ticker, problem
