SELECT ticker, max(period) AS published, count(*) AS observed_rows,
       count(*) - count(period) AS undated_rows
FROM sightings
GROUP BY ticker
