WITH arrivals AS (
    SELECT base, quote, date, timezone('UTC', min(received_at))::DATE - date AS delay
    FROM valid
    GROUP BY base, quote, date
)
SELECT base, quote, count(*) AS records, max(date) AS latest_date,
    (DATE '2025-06-01' - latest_date)::INTEGER AS age_days, age_days > 4 AS stale,
    count(*) FILTER (delay > 1) AS late_records, max(delay)::INTEGER AS max_delay_days
FROM arrivals
GROUP BY base, quote
