SELECT base, date, quote, rate, ingest_seq
FROM typed
QUALIFY row_number() OVER (PARTITION BY base, quote, date ORDER BY ingest_seq DESC) = 1
