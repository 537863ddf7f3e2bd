SELECT base, date, quote, rate, TIMESTAMPTZ '2025-06-01 08:00:00+00' AS extracted_at,
    previous_rate, daily_change_pct, rate_7_days_ago, change_7d_pct
FROM analysis
