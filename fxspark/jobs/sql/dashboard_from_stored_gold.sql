SELECT 'trend' AS report, base, quote, date, rate AS value FROM analysis
UNION ALL
SELECT 'changes', base, quote, date, daily_change_pct FROM analysis
WHERE daily_change_pct IS NOT NULL
UNION ALL
SELECT 'latest_rate', base, quote, date, rate FROM latest
UNION ALL
SELECT 'latest_daily', base, quote, date, daily_change_pct FROM latest
WHERE daily_change_pct IS NOT NULL
UNION ALL
SELECT 'latest_7d', base, quote, date, change_7d_pct FROM latest WHERE change_7d_pct IS NOT NULL
UNION ALL
SELECT 'summary', base, quote, NULL, round(avg(rate)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
FROM clean GROUP BY base, quote
UNION ALL
SELECT 'latest_date', NULL, NULL, max(date), NULL FROM clean
UNION ALL
SELECT 'total_records', NULL, NULL, NULL, count(*) FROM clean
UNION ALL
SELECT 'currencies', NULL, NULL, NULL, count(DISTINCT quote) FROM clean
