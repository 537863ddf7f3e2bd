SELECT cutoff::DATE AS cutoff_date, base, quote, date, rate
FROM generate_series(TIMESTAMP '2024-05-01 08:00', TIMESTAMP '2025-06-01 08:00', INTERVAL 1 MONTH)
    AS cutoffs (cutoff)
JOIN valid ON timezone('UTC', received_at) <= cutoff
QUALIFY row_number() OVER (PARTITION BY cutoff, base, quote ORDER BY date DESC, ingest_seq DESC) = 1
