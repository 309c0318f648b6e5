-- Every month label, in lower case, with its period.
SELECT lower(strftime(month, '%b%y')) AS month_label, month::DATE AS period
FROM range(DATE '1970-01-01', DATE '2070-01-01', INTERVAL 1 MONTH) AS months(month)
