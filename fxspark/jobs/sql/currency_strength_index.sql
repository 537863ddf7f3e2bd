WITH pairs AS (
    SELECT base, quote, arg_min(rate, date) AS first_rate FROM clean WHERE base <> quote GROUP BY ALL
),
days AS (
    SELECT base, date, count(*) AS quotes
    FROM analysis
    WHERE previous_rate IS NOT NULL AND base <> quote
    GROUP BY ALL
),
grid AS (SELECT * FROM days JOIN pairs USING (base))
SELECT grid.base, grid.date, quotes,
    100 * geomean(coalesce(rate / first_rate, 1)) AS strength_index
FROM grid
ASOF LEFT JOIN clean ON grid.base = clean.base AND grid.quote = clean.quote AND grid.date >= clean.date
GROUP BY ALL
