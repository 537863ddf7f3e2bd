SELECT *, total_rows - unique_rows AS duplicate_rows
FROM (
    SELECT 'history' AS feed, count(*) AS total_rows,
        count(DISTINCT (date, base, quote)) AS unique_rows
    FROM typed
    UNION ALL
    SELECT 'latest', count(*), count(DISTINCT (date, base, quote)) FROM typed_latest
)
