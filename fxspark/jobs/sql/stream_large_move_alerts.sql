SELECT base, quote, date, rate, previous_rate, daily_change_pct
FROM analysis
WHERE abs(daily_change_pct) >= 2
