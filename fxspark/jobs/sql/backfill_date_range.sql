SELECT base, quote, date, arg_max(rate, ingest_seq) AS rate,
    date BETWEEN DATE '2025-01-20' AND DATE '2025-02-28' AS reloaded
FROM valid
WHERE reloaded OR received_at < TIMESTAMPTZ '2025-02-15 00:00:00+00'
GROUP BY base, quote, date
