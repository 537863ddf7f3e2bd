WITH moves AS (
    SELECT *,
        CASE WHEN rate > previous_rate THEN 'up' WHEN rate < previous_rate THEN 'down' END
            AS direction,
        row_number() OVER (PARTITION BY base, quote ORDER BY date)
            - row_number() OVER (PARTITION BY base, quote, direction ORDER BY date) AS streak
    FROM analysis
)
SELECT base, quote, min(date) AS start_date, max(date) AS end_date, direction, count(*) AS records,
    (arg_max(rate, date) - arg_min(previous_rate, date)) / arg_min(previous_rate, date) * 100
        AS total_change_pct
FROM moves
WHERE direction IS NOT NULL
GROUP BY base, quote, direction, streak
HAVING records >= 3
