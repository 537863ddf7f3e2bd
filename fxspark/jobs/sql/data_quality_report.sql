WITH pairs AS (
    SELECT count(*) < max(count(*)) OVER (PARTITION BY base) AS is_short
    FROM clean
    GROUP BY base, quote
),
checks AS (
    SELECT 'http_status' AS check_name, count(*) AS checked,
        count(*) FILTER (status_code IS DISTINCT FROM 200) AS failed
    FROM api_responses
    UNION ALL
    SELECT 'missing_values', count(*),
        count(*) FILTER (base IS NULL OR date IS NULL OR quote IS NULL OR rate IS NULL)
    FROM rate_feed
    UNION ALL
    SELECT 'date_type', count(*), count(date_text) - count(date) FROM typed
    UNION ALL
    SELECT 'numeric_rate', count(*), count(*) FILTER (NOT isfinite(rate) OR rate <= 0) FROM typed
    UNION ALL
    SELECT 'duplicates', count(*), count(*) - count(DISTINCT (base, quote, date)) FROM typed
    UNION ALL
    SELECT 'equal_counts', count(*), count(*) FILTER (is_short) FROM pairs
)
SELECT *, failed = 0 AS passed FROM checks
