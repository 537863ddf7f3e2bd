SELECT company_id, home_currency, date_trunc('month', booked_on)::DATE AS month_start,
    count(*) AS payment_count,
    coalesce(sum(amount::DOUBLE / booking_rate) FILTER (amount > 0), 0) AS inflow,
    coalesce(sum(amount::DOUBLE / booking_rate) FILTER (amount < 0), 0) AS outflow
FROM bookings
WHERE amount IS NOT NULL AND booking_rate IS NOT NULL
GROUP BY ALL
