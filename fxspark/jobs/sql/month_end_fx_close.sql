WITH booking_months AS (
    SELECT *, unnest(generate_series(
        date_trunc('month', booked_on), least(settled_on, DATE '2025-05-31'), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM bookings
    WHERE home_currency <> currency AND amount / booking_rate IS NOT NULL
        AND coalesce(settled_on >= booked_on, true)
),
totals AS (
    SELECT company_id, home_currency, month_start,
        coalesce(sum(amount::DOUBLE / o.rate) FILTER (booked_on < month_start), 0) AS opening_value,
        coalesce(sum(amount::DOUBLE / booking_rate) FILTER (booked_on >= month_start), 0)
            AS booked_value,
        coalesce(sum(amount::DOUBLE / s.rate) FILTER (settled_on <= last_day(month_start)), 0)
            AS settled_value,
        coalesce(sum(amount::DOUBLE / c.rate)
            FILTER (settled_on IS NULL OR settled_on > last_day(month_start)), 0) AS closing_value
    FROM booking_months
    ASOF LEFT JOIN clean AS o
        ON home_currency = o.base AND currency = o.quote AND month_start > o.date
    ASOF LEFT JOIN clean AS s
        ON home_currency = s.base AND currency = s.quote AND settled_on >= s.date
    ASOF LEFT JOIN clean AS c
        ON home_currency = c.base AND currency = c.quote AND last_day(month_start) >= c.date
    GROUP BY ALL
)
SELECT *, closing_value + settled_value - booked_value - opening_value AS fx_result FROM totals
