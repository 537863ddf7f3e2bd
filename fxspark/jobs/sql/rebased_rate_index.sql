WITH anchors AS (
    SELECT base, quote, min(date) AS anchor_date, arg_min(rate, date) AS anchor_rate
    FROM clean
    WHERE date >= DATE '2025-01-01'
    GROUP BY ALL
)
SELECT base, quote, date, anchor_date, rate / anchor_rate * 100 AS rate_index
FROM clean
JOIN anchors USING (base, quote)
