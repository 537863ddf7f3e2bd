SELECT base, date, CASE WHEN daily_change_pct > 0 THEN 'up' ELSE 'down' END AS direction,
    row_number() OVER (
        PARTITION BY base, date, direction ORDER BY abs(daily_change_pct) DESC, quote
    )::INTEGER AS place,
    quote, daily_change_pct
FROM analysis
WHERE daily_change_pct <> 0
QUALIFY place <= 3
