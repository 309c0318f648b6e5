WITH newest AS (SELECT DISTINCT ON (ticker) * FROM versions WHERE valid ORDER BY version_no DESC)
SELECT held.ticker, frequency, section, metric, period, held.amount AS old_amount,
       answered.amount AS new_amount, held.preliminary AS old_preliminary, response_id
FROM cells AS held
JOIN cells AS answered USING (ticker, frequency, section, metric, period, dated)
JOIN newest ON newest.doc = answered.doc
WHERE held.source = 'stored' AND dated AND held.amount <> answered.amount
