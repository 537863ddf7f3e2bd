WITH runs AS (
    SELECT * FROM (
        VALUES (TIMESTAMPTZ '2025-05-31 08:00:00+00', false), (TIMESTAMPTZ '2025-06-01 08:00:00+00', true)
    ) AS times (run_at, sees_all), (VALUES ('history'), ('latest')) AS feeds (source)
),
deliveries AS (
    SELECT *, coalesce(
        base IS NOT NULL AND quote IS NOT NULL AND date IS NOT NULL AND isfinite(rate) AND rate > 0,
        false
    ) AS is_valid, {'base': base, 'quote': quote, 'date': date}::JSON AS key
    FROM (
        SELECT 'history' AS feed, base, quote, date, rate, received_at FROM typed
        UNION ALL
        SELECT 'latest', base, quote, date, rate, received_at FROM typed_latest
    )
)
SELECT run_at, source AS feed, count(key) AS total_rows, count(key) - count(base) AS null_base,
    count(key) - count(date) AS null_date, count(key) - count(quote) AS null_quote,
    count(key) - count(rate) AS null_rate, count(key) - count(DISTINCT key) AS duplicate_rows,
    count(key) FILTER (NOT is_valid) AS invalid_rows,
    count(DISTINCT key) FILTER (is_valid) AS stored_rows
FROM runs
LEFT JOIN deliveries ON source = deliveries.feed AND (sees_all OR received_at < run_at)
GROUP BY run_at, source
