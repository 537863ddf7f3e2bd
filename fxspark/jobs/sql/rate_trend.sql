SELECT date, base, quote, rate, daily_change_pct, change_7d_pct FROM analysis
