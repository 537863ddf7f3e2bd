SELECT base, quote, rate,
    row_number() OVER (PARTITION BY base ORDER BY rate DESC NULLS LAST, quote)::INTEGER
        AS place
FROM latest
