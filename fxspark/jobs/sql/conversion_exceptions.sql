SELECT payment_id, company_id, home_currency, currency,
    (booked_on - booking_rate_date)::INTEGER AS rate_age_days,
    CASE
        WHEN amount IS NULL OR booked_on IS NULL OR home_currency IS NULL OR currency IS NULL
            THEN 'missing_field'
        WHEN booking_rate IS NULL THEN 'no_rate'
        WHEN rate_age_days > 4 THEN 'stale_rate'
    END AS reason
FROM bookings
WHERE reason IS NOT NULL
