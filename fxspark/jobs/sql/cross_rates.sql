WITH euro AS (
    SELECT date, quote AS currency, rate AS units FROM clean WHERE base = 'EUR' AND quote <> 'EUR'
    UNION
    SELECT date, 'EUR', 1.0 FROM clean WHERE base = 'EUR' AND quote <> 'EUR'
)
SELECT b.currency AS base, q.currency AS quote, date, q.units / b.units AS rate
FROM euro AS b
JOIN euro AS q USING (date)
WHERE b.currency IN ('USD', 'GBP', 'CHF', 'JPY', 'CAD', 'AUD') AND q.currency <> b.currency
