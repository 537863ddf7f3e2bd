SELECT base, quote, date, rate, daily_change_pct, change_7d_pct,
    row_number() OVER (PARTITION BY base ORDER BY daily_change_pct DESC NULLS LAST, quote)::INTEGER
        AS place
FROM latest
