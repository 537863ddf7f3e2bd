SELECT base, quote, date, rate, ingest_seq, received_at FROM clean
