WITH steps AS (
    SELECT base, quote, date AS left_on,
        lead(date) OVER (PARTITION BY base, quote ORDER BY date) AS resumed_on
    FROM clean
)
SELECT base, quote, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_dates
FROM steps
JOIN (SELECT DISTINCT base, date FROM clean) USING (base)
WHERE resumed_on - left_on > 1 AND date > left_on AND date < resumed_on
GROUP BY base, quote, left_on
