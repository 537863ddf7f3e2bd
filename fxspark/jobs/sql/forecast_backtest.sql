WITH history AS (
    SELECT base, quote, rate, lag(rate) OVER pair AS previous, lag(rate, 8) OVER pair AS oldest,
        avg(rate) OVER (pair ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean
    FROM clean
    WINDOW pair AS (PARTITION BY base, quote ORDER BY date)
    QUALIFY oldest IS NOT NULL
),
guesses AS (
    SELECT base, quote, rate, 'last' AS method, previous AS guess FROM history
    UNION ALL SELECT base, quote, rate, 'mean', mean FROM history
    UNION ALL SELECT base, quote, rate, 'drift', previous + (previous - oldest) / 7 FROM history
)
SELECT base, quote, method, count(*) AS forecasts,
    avg(abs(guess - rate) / rate * 100) AS mean_error_pct
FROM guesses
GROUP BY ALL
