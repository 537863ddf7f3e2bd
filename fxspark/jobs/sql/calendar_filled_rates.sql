WITH days AS (
    SELECT base, quote, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM clean
    GROUP BY base, quote
)
SELECT d.base, d.quote, d.date, rate, c.date AS source_date, c.date <> d.date AS filled
FROM days AS d
ASOF JOIN clean AS c ON d.base = c.base AND d.quote = c.quote AND d.date >= c.date
