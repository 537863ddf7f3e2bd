SELECT ingest_seq, base, date, quote, rate, TIMESTAMPTZ '2025-06-01 08:00:00+00' AS extracted_at
FROM typed
