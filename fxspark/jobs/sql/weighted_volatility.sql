SELECT base, quote, date,
    sqrt(list_reduce(
        list(daily_change_pct ** 2) OVER (PARTITION BY base, quote ORDER BY date),
        lambda variance, square: 0.94 * variance + 0.06 * square
    )) AS volatility_pct
FROM analysis
WHERE daily_change_pct IS NOT NULL
