-- CSV does not tell empty text from null.
SELECT nullif(ticker, '') AS ticker, nullif(date_label, '') AS date_label,
       nullif(shares_outstanding, '') AS shares_outstanding, load_date
FROM observations
