SELECT base, quote, change_7d_pct,
    row_number() OVER (PARTITION BY base ORDER BY change_7d_pct DESC NULLS LAST, quote)::INTEGER
        AS place
FROM latest
WHERE change_7d_pct IS NOT NULL
