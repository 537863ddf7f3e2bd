SELECT base, quote, date, rate, daily_change_pct, change_7d_pct FROM latest
