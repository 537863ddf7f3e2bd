WITH euro AS (
    SELECT date, quote AS currency, rate AS units FROM clean WHERE base = 'EUR' AND quote <> 'EUR'
    UNION
    SELECT date, 'EUR', 1.0 FROM clean WHERE base = 'EUR' AND quote <> 'EUR'
)
SELECT base, quote, c.date, rate, q.units / b.units AS implied_rate,
    (rate - implied_rate) / implied_rate * 100 AS deviation_pct
FROM clean AS c
JOIN euro AS b ON b.date = c.date AND b.currency = base
JOIN euro AS q ON q.date = c.date AND q.currency = quote
WHERE base <> 'EUR' AND abs(deviation_pct) > 0.5
