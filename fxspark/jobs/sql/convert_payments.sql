SELECT payment_id, company_id, booking_rate_date AS rate_date, booking_rate AS rate,
    amount::DOUBLE / booking_rate AS home_amount
FROM bookings
