WITH sectors AS (SELECT DISTINCT ON (ticker) ticker, sector FROM ticker_list ORDER BY line_no),
latest AS (SELECT DISTINCT ON (ticker) * FROM stored_quarters ORDER BY period DESC)
SELECT sector,
       row_number() OVER (PARTITION BY sector ORDER BY pe_ratio, ticker)::INTEGER AS place,
       ticker, period, pe_ratio,
       median(pe_ratio::DOUBLE) OVER (PARTITION BY sector) AS sector_median
FROM sectors
JOIN latest USING (ticker)
WHERE sector IS NOT NULL AND pe_ratio > 0
QUALIFY place <= 10
