WITH missing AS (
    SELECT base, quote, date
    FROM (SELECT base, quote, min(date) AS began, max(date) AS ended FROM clean GROUP BY ALL)
    JOIN (SELECT DISTINCT base, date FROM clean) USING (base)
    WHERE date BETWEEN began AND ended
    EXCEPT
    SELECT base, quote, date FROM clean
),
numbered AS (
    SELECT base, quote, min(date) AS gap_start,
        row_number() OVER (PARTITION BY base ORDER BY min(date), quote) AS place
    FROM missing
    GROUP BY base, quote
)
SELECT row_number() OVER (ORDER BY base, min(place)) AS request_id, 'history' AS kind, base,
    list(quote ORDER BY quote) AS quotes, min(gap_start) AS from_date
FROM numbered
GROUP BY base, (place - 1) // 50
