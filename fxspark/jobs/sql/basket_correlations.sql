SELECT a.base, a.quote, b.quote AS benchmark_quote, count(*) AS shared_dates,
    CASE WHEN min(a.daily_change_pct) < max(a.daily_change_pct)
        AND min(b.daily_change_pct) < max(b.daily_change_pct)
        THEN corr(a.daily_change_pct, b.daily_change_pct)
    END AS correlation
FROM analysis AS a
JOIN analysis AS b USING (date)
WHERE b.base = 'EUR' AND b.quote IN ('USD', 'GBP', 'CHF', 'JPY', 'CAD', 'AUD')
    AND a.daily_change_pct IS NOT NULL AND b.daily_change_pct IS NOT NULL
GROUP BY ALL
HAVING shared_dates >= 20
