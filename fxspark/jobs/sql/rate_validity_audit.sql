SELECT 'missing' AS verdict, count(*) AS row_count FROM rate_feed WHERE rate IS NULL
UNION ALL SELECT 'non_finite', count(*) FROM rate_feed WHERE NOT isfinite(rate)
UNION ALL SELECT 'non_positive', count(*) FROM rate_feed WHERE isfinite(rate) AND rate <= 0
UNION ALL SELECT 'valid', count(*) FROM rate_feed WHERE isfinite(rate) AND rate > 0
