WITH marked AS (
    SELECT *, rate IS DISTINCT FROM lag(rate) OVER deliveries AS starts
    FROM (SELECT DISTINCT * FROM valid)
    WINDOW deliveries AS (PARTITION BY base, quote, date ORDER BY ingest_seq)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER deliveries AS version
    FROM marked
    WINDOW deliveries AS (PARTITION BY base, quote, date ORDER BY ingest_seq)
),
versions AS (
    SELECT base, quote, date, version::INTEGER AS version, rate, count(*) AS deliveries,
        arg_min(received_at, ingest_seq) AS known_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(known_from) OVER (PARTITION BY base, quote, date ORDER BY version) AS known_to
FROM versions
QUALIFY count(*) OVER (PARTITION BY base, quote, date) > 1
