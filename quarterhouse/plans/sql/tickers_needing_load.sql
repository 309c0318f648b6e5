SELECT ticker FROM freshness_report WHERE state IN ('missing', 'stale')
