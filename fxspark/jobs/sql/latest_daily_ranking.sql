SELECT base, quote, daily_change_pct,
    row_number() OVER (PARTITION BY base ORDER BY daily_change_pct DESC NULLS LAST, quote)::INTEGER
        AS place
FROM latest
WHERE daily_change_pct IS NOT NULL
