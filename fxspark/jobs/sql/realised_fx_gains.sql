WITH results AS (
    SELECT company_id, home_currency, settled_on,
        amount::DOUBLE / CASE WHEN home_currency = currency THEN 1.0 ELSE rate END
            - amount::DOUBLE / booking_rate AS result
    FROM bookings
    ASOF LEFT JOIN clean ON home_currency = base AND currency = quote AND settled_on >= date
    WHERE settled_on >= booked_on
)
SELECT company_id, home_currency, date_trunc('month', settled_on)::DATE AS month_start,
    count(*) AS payment_count,
    coalesce(sum(result) FILTER (result > 0), 0) AS gains,
    coalesce(sum(result) FILTER (result < 0), 0) AS losses
FROM results
WHERE result IS NOT NULL
GROUP BY ALL
