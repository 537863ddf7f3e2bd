SELECT date, base, quote, daily_change_pct FROM analysis WHERE daily_change_pct IS NOT NULL
