WITH winners AS (
    SELECT payment_id, company_id, amount::DOUBLE AS amount,
        max((date, ingest_seq, rate)) AS final,
        max((date, ingest_seq, rate)) FILTER (received_at <= recorded_at) AS known
    FROM bookings
    JOIN valid ON base = home_currency AND quote = currency AND date <= booked_on
    WHERE amount IS NOT NULL AND home_currency <> currency
    GROUP BY ALL
)
SELECT payment_id, company_id, known[3] AS known_rate, final[3] AS final_rate,
    CASE WHEN known IS NULL THEN 'first_rate' WHEN known[1] = final[1] THEN 'revised'
        ELSE 'newer_rate' END AS reason,
    amount / final[3] - coalesce(amount / known[3], 0) AS adjustment
FROM winners
WHERE known[3] IS DISTINCT FROM final[3]
