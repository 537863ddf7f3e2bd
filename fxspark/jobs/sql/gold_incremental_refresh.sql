WITH stored AS (
    SELECT base, quote, date, arg_max(rate, ingest_seq) AS rate
    FROM valid
    WHERE received_at < TIMESTAMPTZ '2025-05-25 00:00:00+00'
    GROUP BY ALL
),
stored_gold AS (
    SELECT *, lag(rate) OVER pair AS previous_rate, lag(rate, 7) OVER pair AS rate_7_days_ago
    FROM stored
    WINDOW pair AS (PARTITION BY base, quote ORDER BY date)
)
SELECT base, quote, date, a.rate, a.previous_rate, daily_change_pct, a.rate_7_days_ago,
    change_7d_pct, CASE WHEN s.rate IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM analysis AS a
LEFT JOIN stored_gold AS s USING (base, quote, date)
WHERE a.rate IS DISTINCT FROM s.rate
    OR a.previous_rate IS DISTINCT FROM s.previous_rate
    OR a.rate_7_days_ago IS DISTINCT FROM s.rate_7_days_ago
