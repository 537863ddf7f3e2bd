WITH months AS (
    SELECT base, quote, date_trunc('month', date)::DATE AS month_start, count(*) AS records,
        arg_min(rate, date) AS opening_rate, arg_max(rate, date) AS closing_rate,
        min(rate) AS minimum_rate, max(rate) AS maximum_rate, avg(rate) AS average_rate
    FROM clean
    GROUP BY ALL
)
SELECT m.*, (m.closing_rate - e.closing_rate) / e.closing_rate * 100 AS monthly_change_pct
FROM months AS m
LEFT JOIN months AS e
    ON m.base = e.base AND m.quote = e.quote AND m.month_start = e.month_start + INTERVAL 1 MONTH
