WITH closing AS (
    SELECT base AS home_currency, quote AS currency, arg_max(rate, date) AS closing_rate
    FROM clean
    WHERE date <= DATE '2025-03-31'
    GROUP BY ALL
)
SELECT company_id, home_currency, currency, count(*) AS open_payments,
    sum(amount)::DECIMAL(28, 2) AS net_amount, closing_rate,
    net_amount::DOUBLE / closing_rate AS home_value
FROM bookings
LEFT JOIN closing USING (home_currency, currency)
WHERE booked_on <= DATE '2025-03-31' AND (settled_on IS NULL OR settled_on > DATE '2025-03-31')
    AND amount IS NOT NULL AND home_currency <> currency
GROUP BY company_id, home_currency, currency, closing_rate
