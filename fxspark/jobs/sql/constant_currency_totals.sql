WITH budget AS (
    SELECT base AS home_currency, quote AS currency, arg_max(rate, date) AS rate
    FROM clean
    WHERE date <= DATE '2024-12-31'
    GROUP BY ALL
),
priced AS (
    SELECT *, CASE WHEN home_currency = currency THEN 1.0 ELSE rate END AS budget_rate
    FROM bookings
    LEFT JOIN budget USING (home_currency, currency)
)
SELECT company_id, home_currency, kind, date_trunc('month', booked_on)::DATE AS month_start,
    count(*) AS payment_count, sum(amount::DOUBLE / booking_rate) AS actual_total,
    sum(amount::DOUBLE / budget_rate) AS budget_total
FROM priced
WHERE booked_on > DATE '2024-12-31' AND amount IS NOT NULL AND budget_rate IS NOT NULL
GROUP BY ALL
