WITH figures AS (
    SELECT ticker, frequency, metric, period, amount
    FROM cells
    WHERE source = 'stored' AND section = 'income_statement' AND dated AND amount IS NOT NULL
)
SELECT ticker, frequency, metric, later.period, later.amount, earlier.amount AS prior_amount,
       (later.amount - prior_amount)::DOUBLE / nullif(abs(prior_amount), 0)::DOUBLE AS growth
FROM figures AS later
JOIN figures AS earlier USING (ticker, frequency, metric)
WHERE earlier.period + INTERVAL 12 MONTH = later.period
