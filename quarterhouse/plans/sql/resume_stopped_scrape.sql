WITH saved AS (
    SELECT ticker, date_label, shares_outstanding, load_date
    FROM observation_records
    WHERE ticker IS NOT NULL
      AND (load_date - INTERVAL 23 HOUR)::DATE
          = (SELECT (max(modified_at) - INTERVAL 23 HOUR)::DATE FROM observation_files)
      AND file_path NOT IN (SELECT file_path FROM observation_records WHERE load_date IS NULL)
)
SELECT *, 'saved' AS origin FROM saved
UNION ALL
SELECT *, 'scraped' FROM scrape_observations ANTI JOIN saved USING (ticker)
