SELECT file_name, ticker, date_label, shares_outstanding, load_date
FROM observation_records
WHERE load_date IS NOT NULL
