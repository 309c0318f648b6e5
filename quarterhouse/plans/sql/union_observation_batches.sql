SELECT 'history' AS batch, ticker, date_label, shares_outstanding, load_date FROM observations
UNION ALL
SELECT * FROM stage_observation_files
